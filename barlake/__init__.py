"""A Spark data warehouse for daily price bars, with ingestion, data quality checks, features and monitoring."""

__version__ = "0.1.0"
