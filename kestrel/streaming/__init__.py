"""Structured Streaming jobs that resume where they stopped."""
