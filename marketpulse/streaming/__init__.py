"""Structured Streaming jobs that keep the result tables up to date."""
