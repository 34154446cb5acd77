"""Structured Streaming jobs: ingestion, per-batch actions and running aggregates."""
