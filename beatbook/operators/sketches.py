"""Mergeable sketches for approximate counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2 ** 14 registers give a standard error of 0.8%, so a 5% error is six standard deviations.
_REGISTER_BITS = 14

# Table-wide sketches are first merged into this many buckets, since one task could not merge a sketch per input split.
_MERGE_BUCKETS = 256


def merge_bucket() -> Column:
    """Return a grouping column, constant within a partition, for two-stage global aggregation."""
    return (F.spark_partition_id() % _MERGE_BUCKETS).alias("_lane")


def fingerprint(column: str) -> Column:
    """Hash a column of any type to a bigint, preserving nulls. Sketching strings directly would skip empty strings."""
    return F.expr(f"if(`{column}` IS NULL, NULL, xxhash64(`{column}`)) AS `{column}`")


def distinct_sketch(column: str) -> Column:
    """Return an aggregate that builds a HyperLogLog sketch of an integer column's non-null values."""
    return F.expr(f"hll_sketch_agg(`{column}`, {_REGISTER_BITS})")


def distinct_estimate(sketch_col: str) -> Column:
    """Return an aggregate that merges HyperLogLog sketches and estimates their distinct count."""
    return F.expr(f"hll_sketch_estimate(hll_union_agg(`{sketch_col}`))")


def estimate_frequent_values(
    df: DataFrame, column: str, *, min_share: float, error: float
) -> DataFrame:
    """Return the non-null values of ``column`` whose ``count_estimate`` is at least ``min_share`` of ``total_rows``.

    Makes one pass over the data and shuffles only sketches. Each estimate is off by at most ``error`` times the total.
    """
    # A frequent-items sketch with n counters has an error below 3.5 / n of the total.
    num_counters = int(3.5 / error) + 1
    max_items = min(int(1 / (min_share - error)) + 1, num_counters)
    bucket_sketches_df = (
        df.dropna(subset=[column])
        .select(column, merge_bucket())
        .groupBy("_lane")
        .agg(
            F.expr(f"approx_top_k_accumulate(`{column}`, {num_counters}) AS sketch"),
            F.count("*").alias("rows"),
        )
    )
    # Group by a constant, because an ungrouped aggregate would try to combine sketches on an empty partition and fail.
    merged_df = bucket_sketches_df.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        F.sum("rows").alias("total_rows"),
    )
    return (
        merged_df.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {max_items}))", "total_rows"
        )
        .where(f"count >= {min_share}D * total_rows")
        .selectExpr(f"item AS `{column}`", "count AS count_estimate", "total_rows")
    )
