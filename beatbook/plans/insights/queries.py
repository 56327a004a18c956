"""Named insight queries. All use the clean incidents, which have both a category and coordinates."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.plans.insights import breakdowns, reports
from beatbook.plans.warehouse.clean import read_clean
from beatbook.sources.datasets import dataset_path


def _read_incident_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.build_incident_measures(read_clean(spark, data_dir))


def top_categories_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent categories with their percentage of all incidents."""
    return reports.top_categories(_read_incident_measures(spark, data_dir))


def incidents_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per hour of the day."""
    return reports.by_hour(_read_incident_measures(spark, data_dir))


def incidents_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per day of the week, as recorded in the source data."""
    return reports.by_weekday(_read_incident_measures(spark, data_dir))


def incidents_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incident count and mean coordinates per police district."""
    return reports.by_district(_read_incident_measures(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per year and month."""
    return reports.by_month(_read_incident_measures(spark, data_dir))


def resolution_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resolution rate for each of the ten most frequent categories."""
    return reports.resolution_rates(_read_incident_measures(spark, data_dir))


def top_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fifteen neighborhoods with the most incidents."""
    return reports.busiest_neighborhoods(_read_incident_measures(spark, data_dir))


def hour_weekday_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per hour and weekday for the heatmap."""
    return reports.by_hour_and_weekday(_read_incident_measures(spark, data_dir))


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall counts of incidents, categories and districts."""
    return reports.headline_figures(_read_incident_measures(spark, data_dir))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents, cases and resolved incidents by year, district and category, with all subtotals."""
    return breakdowns.build_year_district_category_cube(read_clean(spark, data_dir))


def district_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each district's category distribution with the citywide distribution."""
    return breakdowns.compute_category_mix(read_clean(spark, data_dir))


def category_peak_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak weekday and hour for each category."""
    return breakdowns.find_peak_times(read_clean(spark, data_dir))
