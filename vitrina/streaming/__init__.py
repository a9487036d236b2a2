"""Structured Streaming versions of the incrementally maintained tables."""
