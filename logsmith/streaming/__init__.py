"""Structured Streaming jobs over arriving raw log files."""
