"""Structured Streaming jobs that incrementally update a store and its live tables."""
