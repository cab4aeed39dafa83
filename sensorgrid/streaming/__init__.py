"""Structured Streaming jobs that incrementally update stored tables as new files arrive."""
