"""Catalog tables for analytics: the clean table, its summary view and a star schema."""
