"""Structured Streaming jobs over landing folders: bronze ingest, silver dedup, running metrics."""
