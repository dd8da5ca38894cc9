"""Red-flag analytics for open public-procurement data, on Apache Spark."""
