"""Data sources and sinks: pinned dataset schemas, CSV files and the table store."""
