"""Structured Streaming jobs over release rows arriving as files."""
