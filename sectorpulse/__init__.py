"""Order ingestion and industry analytics for a wholesaler, built on PySpark."""

__version__ = "0.2.0"
