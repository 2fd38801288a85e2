"""Structured Streaming jobs over landing folders of export files."""
