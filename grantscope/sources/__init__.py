"""Readers of landed exports and dimensions, and writers of enriched tables."""
