"""Structured Streaming jobs over arriving activity, view and cell files."""
