"""DataFrame transformations used by ingestion and the data mart."""
