"""Structured Streaming jobs that incrementally update stored tables as the map is edited."""
