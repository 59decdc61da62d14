"""Declared schemas, readers, typed loaders and ingest jobs."""
