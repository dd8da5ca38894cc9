"""Incremental jobs: resumable ingestion and streaming table updates."""
