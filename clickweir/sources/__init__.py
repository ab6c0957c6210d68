"""Readers, writers and the persistent tables maintained by jobs."""
