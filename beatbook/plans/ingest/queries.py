"""Named ingest queries. Queries that write use a scratch workspace and return the data read back from it."""

from pyspark.sql import DataFrame, SparkSession

from beatbook import schemas
from beatbook.plans.ingest import updates
from beatbook.sources.datasets import dataset_path, read_dataset, read_delivery
from beatbook.sources.scratch import new_scratch_path


def insert_new_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the existing incidents unchanged, plus the first exported version of each new row id."""
    table = updates.open_incidents_table(
        spark,
        dataset_path(data_dir, "incidents_raw"),
        new_scratch_path(spark, "incidents"),
    )
    updates.insert_unknown(table, read_dataset(spark, data_dir, "incident_updates"))
    return table.read()


def merge_corrected_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all exports into the stored incidents and return the result, which matches a full reload."""
    table = updates.open_incidents_table(
        spark,
        dataset_path(data_dir, "incidents_raw"),
        new_scratch_path(spark, "incidents"),
    )
    updates.merge_latest(table, read_dataset(spark, data_dir, "incident_updates"))
    return table.read()
