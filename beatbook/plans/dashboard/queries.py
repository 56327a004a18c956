"""Named dashboard queries."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.plans.dashboard import charts
from beatbook.plans.insights import queries as insights
from beatbook.plans.insights.reports import build_reports
from beatbook.plans.warehouse.clean import read_clean
from beatbook.sources.datasets import read_dataset


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "prediction_log")


def _read_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "model_runs")


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incident counts per year, rolled up from the monthly report."""
    return charts.compute_yearly_totals(insights.monthly_trend(spark, data_dir))


def monthly_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year-over-year change in each month's incident count."""
    return charts.compute_year_over_year(insights.monthly_trend(spark, data_dir))


def hour_weekday_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the heatmap counts to one row per hour and one column per weekday."""
    return charts.pivot_heatmap(insights.hour_weekday_counts(spark, data_dir))


def district_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one map point per district, sized by incident count."""
    centroids = read_dataset(spark, data_dir, "district_centroids")
    return charts.build_map_points(
        insights.incidents_by_district(spark, data_dir), centroids
    )


def bar_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranked series for the dashboard's five bar charts."""
    return charts.build_all_bar_series(
        build_reports(
            read_clean(spark, data_dir), (chart.report for chart in charts.BAR_CHARTS)
        )
    )
