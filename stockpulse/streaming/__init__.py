"""Structured Streaming jobs over the captured change topics."""
