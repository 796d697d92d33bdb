"""Structured Streaming jobs over folders of arriving export files."""
