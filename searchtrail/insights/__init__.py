"""Standard business reports, computed directly from the raw tables."""
