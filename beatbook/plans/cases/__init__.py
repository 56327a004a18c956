"""Case-level analysis: outcomes, linkage through dispatch calls, and reporting delays."""
