"""Structured Streaming jobs that incrementally update stored tables as server data arrives."""
