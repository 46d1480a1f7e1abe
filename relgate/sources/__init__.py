"""Declared schemas, table readers, the relationship ingest and snapshot writers."""
