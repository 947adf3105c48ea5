"""Structured Streaming jobs: continuous ingest, deduplication and report upkeep."""
