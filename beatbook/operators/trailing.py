"""Trailing time window counts that run in linear time and spread hot keys across tasks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatbook.operators.skew import salted_join
from beatbook.sources.scratch import materialize


def with_trailing_counts(
    events: DataFrame, key_col: str, kind_col: str, time_col: str, span: int
) -> DataFrame:
    """Add statistics on strictly earlier events with the same key. The key, kind and time columns must be non-null.

    ``recent_count`` is the number of events at most ``span`` earlier, and ``recent_same_kind`` counts those with the
    same ``kind_col``. ``since_previous`` is the time since the previous event regardless of ``span``, or null if none.

    Events are pre-aggregated by timestamp and bucketed into periods of length ``span``. A timestamp's trailing window
    then covers the earlier events in its own period plus those at or after the same offset in the previous period.
    Each window partition therefore needs only two periods of one key, and running sums replace a sliding frame, which
    Spark would recompute for every row.
    """
    event_counts = events.groupBy(key_col, kind_col, time_col).agg(
        F.count("*").alias("_events")
    )
    offset_expr = f"pmod(`{time_col}`, {span})"
    event_counts = event_counts.selectExpr(
        "*",
        f"{offset_expr} AS _offset",
        f"(`{time_col}` - {offset_expr}) DIV {span} AS _period",
    )
    event_counts = materialize(event_counts, "moments")

    current_period = event_counts.withColumnRenamed("_events", "_own")
    previous_period = event_counts.selectExpr(
        key_col, kind_col, "_offset", "_period + 1 AS _period", "_events AS _carried"
    )
    # Start each period with a sentinel row holding the key's previous timestamp, which may be many periods earlier.
    previous_time = F.lag(F.max(time_col)).over(
        Window.partitionBy(key_col).orderBy("_period")
    )
    sentinels = (
        event_counts.groupBy(key_col, "_period")
        .agg(previous_time.alias(time_col))
        .withColumn("_offset", F.lit(-1))
    )
    timeline = current_period.unionByName(
        previous_period, allowMissingColumns=True
    ).unionByName(sentinels, allowMissingColumns=True)

    trailing_counts = timeline.select(
        key_col,
        kind_col,
        time_col,
        "_own",
        _trailing_count(key_col, "_period").alias("recent_count"),
        (
            F.col(time_col)
            - F.max(time_col).over(_preceding_window(key_col, "_period"))
        ).alias("since_previous"),
        _trailing_count(key_col, "_period", kind_col).alias("recent_same_kind"),
    )
    return salted_join(
        events,
        trailing_counts.where("_own IS NOT NULL").drop("_own"),
        [key_col, kind_col, time_col],
    )


def _preceding_window(*partition_cols: str):
    return (
        Window.partitionBy(*partition_cols)
        .orderBy("_offset")
        .rangeBetween(Window.unboundedPreceding, -1)
    )


def _trailing_count(*partition_cols: str) -> Column:
    preceding_window = _preceding_window(*partition_cols)
    full_window = preceding_window.rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    net_change = F.sum(F.expr("coalesce(_own, -_carried)")).over(preceding_window)
    return F.coalesce(F.sum("_carried").over(full_window), F.lit(0)) + F.coalesce(
        net_change, F.lit(0)
    )
