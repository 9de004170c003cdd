"""Structured Streaming jobs that incrementally update tables as source files arrive."""
