"""Structured Streaming jobs over the landed feed."""
