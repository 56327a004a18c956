"""Daily volume forecasting and anomaly detection. Both use pre-aggregated counts, so incidents are scanned once."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatbook.functions.measures import fill_unknown, ratio_or_zero
from beatbook.sources.scratch import materialize

log = logging.getLogger(__name__)

SHIFTS_PER_DAY = 3
HORIZON_DAYS = 28
HISTORY_WEEKS = 52

BASELINE_WEEKS = 8
ANOMALY_THRESHOLD = 3

# Pooled incident count at which a district's weekday-shift history and the citywide pattern get equal weight.
_SHRINKAGE_PRIOR_COUNT = 200


def count_incidents_by_shift(clean_df: DataFrame) -> DataFrame:
    """Count ``incidents`` per district, ``day`` and ``shift``, and materialize the result."""
    grouped_by_shift = clean_df.dropna(subset=["incident_datetime"]).groupBy(
        fill_unknown("police_district").alias("police_district"),
        F.expr("date(incident_datetime) AS day"),
        F.expr(f"int(hour(incident_datetime) DIV {24 // SHIFTS_PER_DAY}) AS shift"),
    )
    return materialize(
        grouped_by_shift.agg(F.count("*").alias("incidents")), "shift-counts"
    )


def forecast(shift_counts: DataFrame) -> DataFrame:
    """Forecast incidents per district, day and shift for the last four weeks ('backtest') and next four ('future').

    Each phase is trained on the preceding 52 weeks. The ``yardstick`` column is the baseline: the historical mean for
    the district, weekday and shift. That mean is noisy at low counts, so the forecast shrinks it towards a pooled
    estimate, which allocates the district's volume for that shift using the citywide weekday distribution.
    """
    latest_day = shift_counts.agg(F.max("day")).scalar()
    phases = F.expr(
        f"stack(2, 'backtest', today - {HORIZON_DAYS - 1}, 'future', today + 1) AS (phase, start)"
    )
    group_cols = ["phase", "police_district", "shift", "weekday"]

    history_df = (
        shift_counts.withColumn("today", latest_day)
        .select("*", phases)
        .withColumn("weekday", F.weekday("day"))
    )
    history_df = history_df.where(
        f"datediff(start, day) BETWEEN 1 AND {7 * HISTORY_WEEKS}"
    )
    citywide_shares = history_df.groupBy("phase", "shift", "weekday").agg(
        F.sum("incidents").alias("share")
    )
    citywide_shares = citywide_shares.withColumn(
        "share",
        ratio_or_zero(
            "share", F.sum("share").over(Window.partitionBy("phase", "shift"))
        ),
    )

    weekday_grid = (
        shift_counts.select("police_district")
        .distinct()
        .withColumn("today", latest_day)
        .select("police_district", phases)
        .withColumn("shift", F.explode(F.sequence(F.lit(0), F.lit(SHIFTS_PER_DAY - 1))))
        .withColumn("first_day", F.expr("explode(sequence(start, start + 6))"))
        .withColumn("weekday", F.weekday("first_day"))
        .join(
            history_df.groupBy(group_cols).agg(F.sum("incidents").alias("own")),
            group_cols,
            "left",
        )
        .join(citywide_shares, ["phase", "shift", "weekday"], "left")
        .fillna(0, ["own", "share"])
        .withColumn(
            "pooled",
            F.col("share") * F.sum("own").over(Window.partitionBy(group_cols[:-1])),
        )
    )
    daily_grid = weekday_grid.selectExpr(
        "*",
        f"explode(sequence(first_day, start + {HORIZON_DAYS - 1}, INTERVAL 7 DAYS)) AS day",
    )
    return daily_grid.join(
        shift_counts, ["police_district", "day", "shift"], "left"
    ).selectExpr(
        "police_district",
        "day AS forecast_day",
        "shift",
        "phase",
        "if(phase = 'backtest', coalesce(incidents, 0), NULL) AS actual_count",
        f"(own * pooled + pooled * {_SHRINKAGE_PRIOR_COUNT}) / (pooled + {_SHRINKAGE_PRIOR_COUNT}) / {HISTORY_WEEKS} AS forecast_count",
        f"own / {HISTORY_WEEKS} AS yardstick",
    )


def report_backtest(forecasts: DataFrame) -> tuple[float | None, float | None]:
    """Log and return the backtest sum of squared errors for the forecast and the baseline (``yardstick``)."""
    sse_exprs = (
        f"sum(pow({prediction_col} - actual_count, 2))"
        for prediction_col in ("forecast_count", "yardstick")
    )
    forecast_sse, baseline_sse = forecasts.selectExpr(*sse_exprs).first()
    log.info(
        "backtest squared error: forecast %s, yardstick %s", forecast_sse, baseline_sse
    )
    return forecast_sse, baseline_sse


def score_daily_anomalies(shift_counts: DataFrame) -> DataFrame:
    """Score each district's count on every date against its median for that weekday over the previous eight weeks."""
    grouped_by_day = shift_counts.groupBy(
        "police_district", F.col("day").alias("incident_day")
    )
    first_day, last_day = (
        shift_counts.agg(agg_func("day")).scalar() for agg_func in (F.min, F.max)
    )
    date_ranges = (
        shift_counts.select("police_district")
        .distinct()
        .withColumns({"first": first_day, "last": last_day})
    )
    daily_counts = (
        date_ranges.select(
            "police_district",
            F.explode(F.sequence("first", "last")).alias("incident_day"),
        )
        .join(
            grouped_by_day.agg(F.sum("incidents").alias("incident_count")),
            ["police_district", "incident_day"],
            "left",
        )
        .fillna(0, ["incident_count"])
    )
    weekday_window = Window.partitionBy(
        "police_district", F.weekday("incident_day")
    ).orderBy("incident_day")
    previous_counts = F.sort_array(
        F.collect_list("incident_count").over(
            weekday_window.rowsBetween(-BASELINE_WEEKS, -1)
        )
    )
    median_expr = (
        f"(earlier[{(BASELINE_WEEKS - 1) // 2}] + earlier[{BASELINE_WEEKS // 2}]) / 2"
    )
    return daily_counts.withColumn("earlier", previous_counts).selectExpr(
        *daily_counts.columns,
        f"if(size(earlier) = {BASELINE_WEEKS}, {median_expr}, NULL) AS expected_count",
        "(incident_count - expected_count) / sqrt(greatest(expected_count, 1)) AS score",
        f"""CASE WHEN score > {ANOMALY_THRESHOLD} THEN 'surge' WHEN score < -{ANOMALY_THRESHOLD} THEN 'dip'
                 WHEN score IS NOT NULL THEN 'usual' END AS status""",
    )
