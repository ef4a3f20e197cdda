"""Read-only data quality audits of source feeds and lake tables."""
