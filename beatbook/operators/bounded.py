"""Collect small results, such as model parameters, to the driver."""

from pyspark.sql import DataFrame, Row


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows of ``df``, raising ValueError rather than truncating if there are more than ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit:,} {description}")
    return rows
