"""Structured Streaming jobs that keep histories and counts as extracts arrive."""
