"""Structured Streaming jobs that incrementally update tables as sessions arrive."""
