"""User behaviour reports computed from an event table."""
