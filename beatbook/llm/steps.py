"""Helpers for materialising intermediate tables in jobs that make multiple passes over a corpus."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook.sources.scratch import new_scratch_path

MAX_BROADCAST_ROWS = 500_000

# For rows that each hold megabytes of packed arrays. Readers and writers buffer a whole row group, so it is kept small.
PACKED_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
}

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def stored(
    rows: DataFrame, purpose: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Materialise ``rows`` as Parquet in the cluster's shared scratch directory and read them back.

    The table survives executor loss, so Spark is configured to delete the upstream shuffle files immediately. A job
    then only needs enough local disk for its largest step rather than for all steps combined.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, purpose)
    with _shuffle_cleanup_enabled(spark):
        rows.write.options(**(options or {})).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def broadcast_if_small(rows: DataFrame, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if the DataFrame has at most ``limit`` rows.

    Triggers a count. Intended for materialised tables with a few numeric columns.
    """
    return F.broadcast(rows) if rows.count() <= limit else rows


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
