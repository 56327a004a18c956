"""Police incident analytics on Spark, from source CSV files to dashboard tables and category classifiers."""

__version__ = "0.1.0"
