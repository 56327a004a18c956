"""Named queries on cases and reporting delays."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.plans.cases import associations, delays, outcomes
from beatbook.plans.warehouse.clean import read_clean
from beatbook.sources.datasets import read_dataset


def case_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate initial and supplemental reports into one row per case, with its latest resolution."""
    return outcomes.aggregate_cases(read_dataset(spark, data_dir, "incidents_raw"))


def linked_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cases by shared dispatch calls to avoid double-counting an event."""
    return outcomes.link_cases(read_dataset(spark, data_dir, "incidents_raw"))


def approx_distinct_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cases per district and month, with subtotals that count each case once."""
    return outcomes.estimate_distinct_cases(read_clean(spark, data_dir))


def report_delay_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize reporting delays by incident category."""
    return delays.summarize_delays_by_category(
        read_dataset(spark, data_dir, "incidents_raw")
    )


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 reporting delay per district and year."""
    return delays.estimate_delay_percentiles(
        read_dataset(spark, data_dir, "incidents_raw")
    )


def offence_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between offence categories that co-occur in a case."""
    return associations.mine_association_rules(
        read_dataset(spark, data_dir, "incidents_raw")
    )
