"""Read and write bucketed Parquet, so joins on the bucket key avoid shuffling the stored rows.

Spark stores bucketing metadata only in its catalog, so each folder is temporarily registered as an external table
while writing or planning a read. Dropping that table does not delete the files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from beatbook.sources import filesystem
from beatbook.sources.catalog import string_literal


def write_buckets(
    rows: DataFrame, folder: str, key: str, num_buckets: int, **options: str
) -> None:
    """Write ``rows`` to a new ``folder``, bucketed and sorted by ``key``, with one file per bucket."""
    spark = rows.sparkSession
    writer = (
        rows.repartition(num_buckets, key)
        .write.bucketBy(num_buckets, key)
        .sortBy(key)
        .options(**options)
    )
    with _temporary_table(spark) as table_name:
        writer.saveAsTable(
            table_name, format="parquet", path=filesystem.qualify_path(spark, folder)
        )


def read_buckets(
    spark: SparkSession, folder: str, schema: StructType, key: str, num_buckets: int
) -> DataFrame:
    """Read data written by :func:`write_buckets`. ``key`` and ``num_buckets`` must match those used to write it."""
    location = string_literal(filesystem.qualify_path(spark, folder))
    with _temporary_table(spark) as table_name:
        storage_clause = (
            f"USING parquet CLUSTERED BY (`{key}`) INTO {num_buckets} BUCKETS"
        )
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) {storage_clause} LOCATION {location}"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"beatbook_buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
