"""Structured Streaming jobs over the counter feed and rider feedback."""
