"""Deduplicate versioned records to one row per key.

Uses an aggregate rather than a window, so each task reduces its rows to one per key before the shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(rows: DataFrame, key: str, order: str) -> DataFrame:
    """Return the row with the lowest ``order`` for each ``key``."""
    return _deduplicate_by_key(rows, key, order, F.min_by)


def last_per_key(rows: DataFrame, key: str, order: str) -> DataFrame:
    """Return the row with the highest ``order`` for each ``key``."""
    return _deduplicate_by_key(rows, key, order, F.max_by)


def _deduplicate_by_key(
    rows: DataFrame, key: str, order: str, agg_func: Callable[[Column, str], Column]
) -> DataFrame:
    value_struct = F.expr(f"struct(* EXCEPT (`{key}`))")
    deduplicated_df = rows.groupBy(key).agg(
        agg_func(value_struct, order).alias("chosen")
    )
    return deduplicated_df.select(key, "chosen.*").selectExpr(
        *(f"`{name}`" for name in rows.columns)
    )
