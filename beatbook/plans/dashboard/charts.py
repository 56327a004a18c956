"""Chart series derived from the standard reports, never from incident-level data."""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatbook.functions.measures import WEEKDAY_NAMES, period_label
from beatbook.operators.ranking import get_top_n
from beatbook.plans.insights import reports

MAX_BARS = 50


class BarChart(NamedTuple):
    """Definition of a bar chart that plots ``measure`` for each key of ``report``."""

    name: str
    report: reports.Report
    measure: str


BAR_CHARTS = (
    BarChart("top_categories_share", reports.CATEGORIES, "incident_count"),
    BarChart("incidents_by_weekday", reports.WEEKDAYS, "incident_count"),
    BarChart("incidents_by_district", reports.DISTRICTS, "incident_count"),
    BarChart("resolution_rate", reports.RESOLUTIONS, "resolution_rate_pct"),
    BarChart("top_neighborhoods", reports.NEIGHBORHOODS, "incident_count"),
)


def compute_yearly_totals(monthly_counts: DataFrame) -> DataFrame:
    """Roll up the monthly report by year, including the number of months covered since a year may be incomplete."""
    return monthly_counts.groupBy("incident_year").agg(
        F.sum("incident_count").alias("incident_count"),
        F.count("*").cast("int").alias("months_covered"),
    )


def compute_year_over_year(monthly_counts: DataFrame) -> DataFrame:
    """Compare each month's incident count with the same month of the previous calendar year."""
    previous_year_window = (
        Window.partitionBy("month").orderBy("incident_year").rangeBetween(-1, -1)
    )
    comparison_df = monthly_counts.select(
        period_label("incident_year", "month").alias("period"),
        "incident_count",
        F.sum("incident_count").over(previous_year_window).alias("previous_count"),
    )
    return comparison_df.withColumn(
        "change_pct",
        F.expr("100D * (incident_count - previous_count) / previous_count"),
    )


def pivot_heatmap(hour_weekday_counts: DataFrame) -> DataFrame:
    """Pivot the heatmap report to one column per weekday. Invalid weekdays are excluded and empty cells are null."""
    pivoted_df = (
        hour_weekday_counts.groupBy("hour_of_day")
        .pivot("incident_day_of_week", list(WEEKDAY_NAMES))
        .sum("incident_count")
    )
    return pivoted_df.toDF(*map(str.lower, pivoted_df.columns))


def build_map_points(districts: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return one map point per reported district at its centroid, falling back to its mean incident coordinates."""
    return districts.join(centroids, "police_district", "left").selectExpr(
        "police_district AS district",
        "coalesce(latitude, avg_lat) AS lat",
        "coalesce(longitude, avg_lon) AS lon",
        "incident_count AS size",
        "latitude IS NOT NULL AS from_lookup",
    )


def build_bar_series(
    report_df: DataFrame, label_col: str, measure_col: str, limit: int = MAX_BARS
) -> DataFrame:
    """Sum ``measure_col`` by ``label_col`` and return the top ``limit`` totals."""
    totals = report_df.groupBy(F.col(label_col).alias("label")).agg(
        F.sum(measure_col).cast("double").alias("value")
    )
    return get_top_n(totals, "value", "label", limit)


def build_all_bar_series(reports_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Union the series for all bar charts and rank the bars within each chart."""
    series = (
        build_bar_series(
            reports_by_name[chart.report.name], *chart.report.keys.names, chart.measure
        ).selectExpr(f"'{chart.name}' AS chart", "*")
        for chart in BAR_CHARTS
    )
    position = F.row_number().over(
        Window.partitionBy("chart").orderBy(F.desc("value"), "label")
    )
    return reduce(DataFrame.union, series).withColumn("position", position)
