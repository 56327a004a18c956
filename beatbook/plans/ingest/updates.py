"""Apply daily exports to a stored table of raw incidents.

Only changed rows are shuffled and written. The target table scan reads just two narrow columns, bucket by bucket.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook import schemas
from beatbook.operators.versions import first_per_key, last_per_key
from beatbook.plans.ingest.export import read_raw
from beatbook.sources import filesystem
from beatbook.sources.scratch import cached
from beatbook.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

# update_id identifies the export that a row came from; it is null for rows from the initial load.
STORED_SCHEMA = schemas.alter_schema(schemas.RAW, update_id=schemas.BIGINT)


class UpdateCounts(NamedTuple):
    """Counts of the distinct row ids in an export that were inserted, updated or skipped."""

    inserted: int
    updated: int
    skipped: int


def open_incidents_table(
    spark: SparkSession, raw_dir: str, base_dir: str
) -> VersionedTable:
    """Open an updatable copy of the current load in ``raw_dir``. Each load gets its own copy under ``base_dir``."""
    table = VersionedTable(
        spark,
        f"{base_dir}/load-{filesystem.fingerprint(spark, raw_dir)}",
        STORED_SCHEMA,
        key="row_id",
    )
    table.replace(
        read_raw(spark, raw_dir).withColumn("update_id", F.lit(None).cast("bigint")),
        version=0,
    )
    return table


def insert_unknown(table: VersionedTable, updates: DataFrame) -> UpdateCounts:
    """Insert the first exported version of each row id missing from ``table``, leaving existing rows unchanged."""
    return _apply(
        table, first_per_key(updates, "row_id", "update_id"), accepted="NOT is_stored"
    )


def merge_latest(
    table: VersionedTable, updates: DataFrame, version: int | None = None
) -> UpdateCounts:
    """Upsert the latest version of each exported row id. Late-arriving exports never overwrite newer data."""
    merge_condition = "stored_update_id IS NULL OR update_id > stored_update_id"
    return _apply(
        table, last_per_key(updates, "row_id", "update_id"), merge_condition, version
    )


def _apply(
    table: VersionedTable,
    source_df: DataFrame,
    accepted: str,
    version: int | None = None,
) -> UpdateCounts:
    target_df = table.read(keys=source_df).selectExpr(
        "row_id", "update_id AS stored_update_id", "true AS is_stored"
    )
    with cached(
        source_df.join(target_df, "row_id", "left").fillna(False, ["is_stored"])
    ) as joined_df:
        totals = joined_df.selectExpr(
            "count_if(NOT is_stored)",
            f"count_if(is_stored AND ({accepted}))",
            f"count_if(NOT ({accepted}))",
        )
        counts = UpdateCounts(*totals.first())
        if counts.updated:
            table.upsert(joined_df.where(accepted), version)
        elif counts.inserted:
            table.append(joined_df.where(accepted), version)
    log.info("%s: %d inserted, %d updated, %d skipped", table.folder, *counts)
    return counts
