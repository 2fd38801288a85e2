"""Cleaning, enrichment, audits and grant reports for development-finance project exports."""

__version__ = "0.1.0"
