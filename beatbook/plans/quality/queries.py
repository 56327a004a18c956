"""Named data quality queries."""

from pyspark.sql import DataFrame, SparkSession

from beatbook import schemas
from beatbook.plans.quality import audits, profiles
from beatbook.sources.datasets import read_dataset


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts from staging through the typed and clean tables to the training input."""
    return audits.reconcile_load(read_dataset(spark, data_dir, "incident_staging"))


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate row IDs in staging and the fields whose later versions the load would drop."""
    return audits.find_duplicate_conflicts(
        read_dataset(spark, data_dir, "incident_staging")
    )


def coordinate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped for missing coordinates, by category and filing channel."""
    return audits.count_missing_coordinates(
        read_dataset(spark, data_dir, "incidents_raw")
    )


def calendar_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatches between the incident datetime and the published year, weekday, date and time."""
    return audits.count_calendar_mismatches(
        read_dataset(spark, data_dir, "incidents_raw")
    )


def correction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per column, the stored incidents whose value the daily exports fill, clear or change."""
    stored_df = read_dataset(spark, data_dir, "incidents_raw")
    return audits.count_corrections_by_column(
        stored_df, read_dataset(spark, data_dir, "incident_updates")
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing values, distinct count, min, max and maximum length of every staged column."""
    return profiles.profile_text_columns(
        read_dataset(spark, data_dir, "incident_staging"), schemas.CSV_FIELDS
    )


def type_coercion_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values of each staged column that parse as its type, and report the most frequent one that fails."""
    return profiles.profile_type_coercion(
        read_dataset(spark, data_dir, "incident_staging")
    )


def value_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full frequency table of each categorical column."""
    return profiles.build_frequency_tables(
        read_dataset(spark, data_dir, "incidents_raw")
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts and approximate distinct counts for all raw columns."""
    return profiles.estimate_cardinality(read_dataset(spark, data_dir, "incidents_raw"))
