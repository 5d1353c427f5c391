"""Structured Streaming jobs that incrementally update published tables."""
