"""Event log ingestion and reconciliation against the stats store."""
