"""News-feed ingestion and category statistics on Apache Spark."""
