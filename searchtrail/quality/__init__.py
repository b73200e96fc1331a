"""Data quality checks, raw table audits and column profiling."""
