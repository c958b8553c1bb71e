"""Structured Streaming jobs that incrementally update labels, profiles, sequences and metrics."""
