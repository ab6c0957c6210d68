"""Batch jobs that read, transform and write data, and are safe to rerun after an interruption."""
