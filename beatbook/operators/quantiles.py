"""Exact medians of groups too large for one task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BUCKET_WIDTH = 2**20


def compute_exact_medians(
    frequencies_df: DataFrame,
    group_col: str,
    value_col: str,
    bucket_width: float = _BUCKET_WIDTH,
) -> DataFrame:
    """Return the ``median`` of each non-null group, averaging the two middle values when the count is even.

    ``frequencies_df`` has one row per group and value, with its ``count``. It is scanned twice: once to count the
    values in buckets of ``bucket_width``, and once to rank the values in the buckets that contain the median. A task
    processes either one group's bucket totals or one bucket's distinct values, whereas Spark's built-in median holds
    all of a group's values in memory.
    """
    bucketed_df = frequencies_df.withColumn(
        "_bucket", F.floor(F.col(value_col) / bucket_width)
    )
    group_window = Window.partitionBy(group_col)
    median_buckets_df = (
        bucketed_df.groupBy(group_col, "_bucket")
        .agg(F.sum("count").alias("_size"))
        .withColumns(
            {
                "_total": F.sum("_size").over(group_window),
                "_before": F.sum("_size").over(group_window.orderBy("_bucket"))
                - F.col("_size"),
            }
        )
        .selectExpr(
            "*",
            "(_total + 1) DIV 2 - _before AS _lower",
            "_total DIV 2 + 1 - _before AS _upper",
        )
        .where("_upper >= 1 AND _lower <= _size")
    )
    return (
        bucketed_df.join(median_buckets_df, [group_col, "_bucket"])
        .withColumn(
            "_through",
            F.sum("count").over(
                Window.partitionBy(group_col, "_bucket").orderBy(value_col)
            ),
        )
        .where("_upper > _through - count AND _lower <= _through")
        .groupBy(group_col)
        .agg(F.avg(value_col).alias("median"))
    )
