"""Continuously maintained marts and ingestion built on Structured Streaming."""
