"""Preparing text for language-model training: filtering, deduplication, scans, mixing, encoding."""
