"""Data ingestion from raw tables and from CSV files with an inferred or declared schema."""
