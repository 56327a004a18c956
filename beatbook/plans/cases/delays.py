"""Delays between incidents and their reports, which indicate how incomplete recent counts are."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook.functions.epoch import MS_PER_DAY, MS_PER_MINUTE
from beatbook.functions.measures import fill_unknown
from beatbook.operators.quantiles import compute_exact_medians
from beatbook.plans.warehouse.clean import IS_CLEAN
from beatbook.sources.scratch import materialize

# Approximate percentiles have a relative rank error of at most 1 / _PERCENTILE_ACCURACY.
_PERCENTILE_ACCURACY = 1_000


def _with_delay(raw_df: DataFrame) -> DataFrame:
    """Filter to clean incidents with both timestamps and add ``delay``. Uses the raw layer to retain milliseconds."""
    valid_df = raw_df.where(
        f"{IS_CLEAN} AND report_datetime IS NOT NULL AND incident_datetime IS NOT NULL"
    )
    return valid_df.withColumn(
        "delay", F.col("report_datetime") - F.col("incident_datetime")
    )


def summarize_delays_by_category(raw_df: DataFrame) -> DataFrame:
    """Return each category's count of reports filed within a day and its mean and exact median delay in minutes.

    Reports dated before their incident are counted in ``negative_count`` and excluded from all other metrics.
    """
    frequencies = materialize(
        _with_delay(raw_df).groupBy("incident_category", "delay").count(), "delays"
    )
    totals = frequencies.groupBy("incident_category").agg(
        F.expr("sum(if(delay < 0, count, 0)) AS negative_count"),
        F.expr("sum(if(delay >= 0, count, 0)) AS row_count"),
        F.expr(
            f"sum(if(delay BETWEEN 0 AND {MS_PER_DAY}, count, 0)) AS within_day_count"
        ),
        F.expr("sum(if(delay >= 0, double(delay) * count, 0)) AS total_delay"),
    )
    medians = compute_exact_medians(
        frequencies.where("delay >= 0"), "incident_category", "delay"
    )
    return totals.join(medians, "incident_category", "left").selectExpr(
        "* EXCEPT (total_delay, median)",
        f"try_divide(total_delay, row_count) / {MS_PER_MINUTE} AS mean_minutes",
        f"median / {MS_PER_MINUTE} AS median_minutes",
    )


def estimate_delay_percentiles(raw_df: DataFrame) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of non-negative delays per district and year."""
    percentiles = (
        _with_delay(raw_df)
        .where("delay >= 0")
        .groupBy(
            fill_unknown("police_district").alias("police_district"), "incident_year"
        )
        .agg(
            F.count("*").alias("row_count"),
            F.percentile_approx("delay", [0.5, 0.9, 0.99], _PERCENTILE_ACCURACY).alias(
                "ms"
            ),
        )
    )
    return percentiles.selectExpr(
        "* EXCEPT (ms)", "ms[0] AS p50_ms", "ms[1] AS p90_ms", "ms[2] AS p99_ms"
    )
