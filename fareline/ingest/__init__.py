"""Ingest exports into the raw tables, from full landing folder loads or record feeds."""
