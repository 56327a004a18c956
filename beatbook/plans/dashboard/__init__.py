"""Dashboard datasets: chart series derived from the reports, model results, and published tables."""
