"""Structured Streaming jobs that incrementally update study results as new files arrive."""
