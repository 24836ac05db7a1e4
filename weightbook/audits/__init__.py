"""Data quality reports that locate missing, duplicate, late, stale and malformed data."""
