"""DataFrame-to-DataFrame operators: enrichment, resolution, audits, reports and more."""
