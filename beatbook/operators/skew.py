"""Salted lookup join for skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook.sources.literals import create_literal_df

ROWS_PER_SALT_BUCKET = 100_000

_SAMPLE_FRACTION = 0.01
_MAX_HOT_KEYS = 10_000
_MAX_SALT_BUCKETS = 10_000


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    how: str = "inner",
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Return ``df.join(lookup_df, join_keys, how)`` for an inner or left join, salting the hot keys.

    Adaptive query execution splits skewed partitions only when both sides come directly from a shuffle, which is not
    the case when the lookup is an aggregate. This join hashes each hot key's rows into salt buckets and replicates its
    lookup row to every bucket; other keys are not salted. Hot keys are detected by sampling ``df``, so it should be
    cheap to scan. The sample affects only the partitioning, never the join result.
    """
    hot_keys = _find_hot_keys(df, join_keys, rows_per_slice)
    if hot_keys is None:
        return df.join(lookup_df, join_keys, how)
    num_buckets = F.coalesce("_slices", F.lit(1))
    salted_df = df.join(hot_keys, join_keys, "left").withColumn(
        "_slice", F.pmod(F.xxhash64(*df.columns), num_buckets)
    )
    replicated_df = lookup_df.join(hot_keys, join_keys, "left").withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return (
        salted_df.drop("_slices")
        .join(replicated_df.drop("_slices"), [*join_keys, "_slice"], how)
        .drop("_slice")
    )


def _find_hot_keys(
    df: DataFrame, join_keys: list[str], rows_per_slice: int
) -> DataFrame | None:
    """Return the hottest keys and their salt bucket counts, capped for broadcasting, or None if no key is hot."""
    num_buckets = F.least(
        F.ceil(F.count("*") / (_SAMPLE_FRACTION * rows_per_slice)),
        F.lit(_MAX_SALT_BUCKETS),
    )
    bucket_counts = (
        df.select(join_keys)
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy(join_keys)
        .agg(num_buckets.alias("_slices"))
    )
    hot_key_rows = (
        bucket_counts.where("_slices > 1")
        .orderBy(F.desc("_slices"))
        .limit(_MAX_HOT_KEYS)
        .collect()
    )
    return (
        F.broadcast(
            create_literal_df(df.sparkSession, hot_key_rows, bucket_counts.schema)
        )
        if hot_key_rows
        else None
    )
