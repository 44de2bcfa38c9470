"""Structured Streaming jobs over the live topic."""
