"""Structured Streaming jobs that incrementally update tables as captures arrive."""
