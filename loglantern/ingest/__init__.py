"""Ingest uploaded JSON Lines into curated tables: validation, file replacement and profiling."""
