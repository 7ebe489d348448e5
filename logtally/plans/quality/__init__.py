"""Data quality checks and remediation for the feeds."""
