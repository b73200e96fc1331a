"""Site-search analytics on Spark: builds validated marts, reports and models from CSV exports."""

__version__ = "0.1.0"
