"""Structured Streaming jobs over arriving ranch records."""
