"""Named warehouse queries that build temporary views or scratch tables and return their contents."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from beatbook.plans.warehouse import clean, dimensions, history
from beatbook.sources.catalog import Database
from beatbook.sources.datasets import dataset_path, read_dataset
from beatbook.sources.scratch import materialize, new_scratch_path
from beatbook.sources.versioned import VersionedTable


def category_summary_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's incident count, district count, time range and mean coordinates via a temporary view."""
    return clean.create_temp_summary_view(clean.read_clean(spark, data_dir))


def incident_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history table and return every distinct version of each incident with its validity interval."""
    table = VersionedTable(
        spark, new_scratch_path(spark, "history"), history.HISTORY_SCHEMA
    )
    raw_df, updates_df = (
        read_dataset(spark, data_dir, name)
        for name in ("incidents_raw", "incident_updates")
    )
    table.replace(history.build_history(raw_df, updates_df))
    return table.read()
