"""Models fitted on events and stream history."""
