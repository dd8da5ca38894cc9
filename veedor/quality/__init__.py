"""Data quality checks: profiling, sampling, join coverage and reconciliation."""
