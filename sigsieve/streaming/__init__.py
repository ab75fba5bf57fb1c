"""Structured Streaming jobs that incrementally update their output as new files arrive."""
