"""Machine learning models trained on the sales star schema with Spark's distributed algorithms."""
