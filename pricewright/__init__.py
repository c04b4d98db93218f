"""Market data ingestion, reporting and price models on Apache Spark."""

__version__ = "0.1.0"
