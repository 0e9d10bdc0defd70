"""Contract-validated ingestion and key-based enrichment of order and customer feeds on Spark."""

__version__ = "0.1.0"
