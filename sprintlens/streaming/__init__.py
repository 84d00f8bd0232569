"""Structured Streaming jobs over arriving export files and survey notes."""
