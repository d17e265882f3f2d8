"""Main text extraction from web pages, using wrappers (page templates) inferred per host."""
