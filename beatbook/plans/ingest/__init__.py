"""Ingest CSV deliveries into a typed table, export it as raw Parquet, and apply daily updates."""
