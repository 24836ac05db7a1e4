"""Models trained on historical data with Spark ML. Each saves its artifacts to a folder, which must be new."""
