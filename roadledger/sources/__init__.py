"""Input tables with declared schemas, and ingestion with validation and quarantine."""
