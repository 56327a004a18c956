"""Audits and profiles that report data quality issues and the rows each stage drops."""
