"""Structured Streaming jobs: continuous ingestion and incremental ledger upkeep."""
