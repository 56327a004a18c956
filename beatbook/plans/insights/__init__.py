"""Standard reports and detailed breakdowns of the clean table by category, location and time."""
