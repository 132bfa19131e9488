"""Table writers: versioned keyed snapshots with commit markers, and folder helpers."""
