"""Structured Streaming jobs that process new files in a landing folder."""
