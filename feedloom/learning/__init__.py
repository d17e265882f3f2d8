"""Models trained on the stored news: category classification, topic clustering and volume forecasting."""
