"""I/O for input tables, CSV deliveries, databases, report files, catalog tables and scratch space."""
