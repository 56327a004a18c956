"""Row numbering and top-k selection with deterministic tie-breaking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatbook.sources.scratch import materialize

MAX_ROWS_PER_WINDOW = 1_000_000


def get_top_n(df: DataFrame, metric_col: str, tiebreak_col: str, n: int) -> DataFrame:
    """Return the top ``n`` rows sorted by descending ``metric_col``, breaking ties by ascending ``tiebreak_col``."""
    return df.orderBy(F.desc(metric_col), tiebreak_col).limit(n)


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    output_col: str,
    rows_per_window: int = MAX_ROWS_PER_WINDOW,
) -> DataFrame:
    """Add ``output_col``, a 1-based bigint row number within each group. ``order_cols`` must not produce ties.

    A window sorts each group in a single task, so a plain window is used only for up to ``rows_per_window`` rows.
    Larger inputs are range-partitioned, numbered within each range, and offset by the row count of preceding ranges.
    """
    df = materialize(df, "ranking")
    row_count = df.count()
    if row_count <= rows_per_window:
        return df.withColumn(
            output_col,
            F.row_number()
            .over(Window.partitionBy(*group_cols).orderBy(*order_cols))
            .cast("bigint"),
        )

    # Range boundaries come from random sampling, so materialize the ranges before two branches of the plan read them.
    ranged_df = df.repartitionByRange(
        row_count // rows_per_window + 1, *group_cols, *order_cols
    )
    ranged_df = materialize(
        ranged_df.withColumn("_range", F.spark_partition_id()), "ranges"
    )
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Wrapping the join key in a struct makes it null-safe; the literal keeps the struct from being empty.
    ranged_df = ranged_df.withColumn("_group", F.struct(F.lit(0), *group_cols))
    offsets_df = ranged_df.groupBy("_group", "_range").agg(F.count("*").alias("_rows"))
    offsets_df = offsets_df.select(
        "_group",
        "_range",
        F.coalesce(F.sum("_rows").over(preceding_window), F.lit(0)).alias("_offset"),
    )
    local_row_number = F.row_number().over(
        Window.partitionBy("_group", "_range").orderBy(*order_cols)
    )
    return ranged_df.join(offsets_df, ["_group", "_range"]).select(
        *df.columns, (F.col("_offset") + local_row_number).alias(output_col)
    )
