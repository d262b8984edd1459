"""Data quality checks, rule suites, and audits of how curation transforms the raw log."""
