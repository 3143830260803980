"""Structured Streaming jobs over the live transaction feed."""
