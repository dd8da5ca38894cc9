"""Red flag indicators outside the metrics layer. Most require a second data source."""
