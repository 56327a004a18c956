"""Build and maintain the clean table: incidents with a category and coordinates, and parsed dates and timestamps."""

import json
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from beatbook import schemas
from beatbook.functions import epoch, parsing
from beatbook.plans.warehouse.layout import PARTITION_COLUMN, STORED, arranged, with_day
from beatbook.sources import filesystem
from beatbook.sources.catalog import Database
from beatbook.sources.datasets import read_dataset
from beatbook.sources.versioned import VersionedTable

RAW_TABLE = "incidents_raw"
# Spark moves a table's partition column to the end, so readers get a view with the columns in their declared order.
CLEAN_STORAGE = "incidents_clean_by_year"
CLEAN_TABLE = "incidents_clean"
# Rows changed since the base table was written, including those that fail IS_CLEAN. The view merges them on read.
CLEAN_CHANGES = "incidents_clean_changes"
SUMMARY_VIEW = "category_summary"

# Stored alongside the base table's data files. Records the path of the versioned source table, the source version
# exposed by the view, and the source version last compacted into the base table.
_SOURCE_METADATA_FILE = "_source.json"

# Changes are compacted into the base table once they exceed this fraction of its row count.
_COMPACTION_THRESHOLD = 0.25

_COPY_VERSION = "copy_version"
_CHANGES_SCHEMA = schemas.alter_schema(STORED, **{_COPY_VERSION: schemas.BIGINT})

IS_CLEAN = (
    "incident_category IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL"
)

_MERGE_ON_READ_QUERY = """
    SELECT {columns} FROM {years} stored LEFT ANTI JOIN {changes} later ON later.row_id = stored.row_id
    UNION ALL
    SELECT {columns}
    FROM (SELECT *, max({version}) OVER (PARTITION BY row_id) AS newest FROM {changes})
    WHERE {version} = newest AND {is_clean}
"""

# Pre-aggregate by category and district so the distinct district count becomes a plain count.
_SUMMARY_QUERY = """
    SELECT incident_category,
           sum(incidents) AS total_incidents,
           count(police_district) AS districts_affected,
           min(earliest) AS first_seen,
           max(latest) AS last_seen,
           sum(latitudes) / sum(incidents) AS avg_lat,
           sum(longitudes) / sum(incidents) AS avg_lon
    FROM (SELECT incident_category, police_district, count(*) AS incidents,
                 min(incident_datetime) AS earliest, max(incident_datetime) AS latest,
                 sum(latitude) AS latitudes, sum(longitude) AS longitudes
          FROM {clean_table}
          GROUP BY incident_category, police_district)
    GROUP BY incident_category
"""


def convert_to_clean_schema(raw: DataFrame) -> DataFrame:
    """Convert raw rows to the clean schema without filtering them."""
    return raw.drop("point").withColumns(
        {
            "incident_datetime": epoch.millis_to_timestamp_seconds("incident_datetime"),
            "incident_date": epoch.millis_to_date("incident_date"),
            "incident_time": epoch.format_time_of_day("incident_time"),
            "report_datetime": epoch.millis_to_timestamp_seconds("report_datetime"),
        }
    )


def clean_from_raw(raw: DataFrame) -> DataFrame:
    """Drop raw rows missing a category or coordinates and convert the rest to the clean schema."""
    return convert_to_clean_schema(raw.where(IS_CLEAN))


def clean_from_text(raw_text: DataFrame) -> DataFrame:
    """Clean an export whose epoch milliseconds and online flag are strings. ``incident_time`` is left unchanged."""
    epoch_columns = ("incident_datetime", "incident_date", "report_datetime")
    return (
        raw_text.where(IS_CLEAN)
        .drop("point")
        .withColumns(
            {name: parsing.read_digits(name, "BIGINT") for name in epoch_columns}
        )
        .withColumns(
            {name: epoch.millis_to_timestamp_seconds(name) for name in epoch_columns}
        )
        .withColumns(
            {
                "incident_date": F.col("incident_date").cast("date"),
                "filed_online": parsing.read_flag("filed_online"),
            }
        )
    )


class RawLayout(NamedTuple):
    """The schema of a raw export and the function that cleans it."""

    schema: StructType
    clean: Callable[[DataFrame], DataFrame]


RAW_LAYOUTS = {
    "millis": RawLayout(schemas.RAW, clean_from_raw),
    "text": RawLayout(schemas.RAW_TEXT, clean_from_text),
}


def rebuild_clean_table(
    database: Database, raw_path: str, layout: str = "millis"
) -> None:
    """Register the raw files as an external table and rebuild the clean table and its summary view from them."""
    schema, clean_fn = RAW_LAYOUTS[layout]
    replace_clean_table(
        database, clean_fn(database.declare_external(RAW_TABLE, schema, raw_path))
    )


def replace_clean_table(database: Database, clean_df: DataFrame) -> None:
    """Overwrite the clean table with ``clean_df``, optimized for filtered reads, and recreate its views."""
    database.replace_table(CLEAN_STORAGE, arranged(clean_df), PARTITION_COLUMN)
    _define_views(database)


def sync_clean_table(database: Database, source: VersionedTable) -> None:
    """Sync the clean table to the current version of the raw ``source`` table.

    If it was built from an earlier version, only the changed rows are written, to a separate changes table. Once
    the changes exceed the compaction threshold, the affected year partitions are rewritten instead.
    """
    spark, version = database.spark, source.version()
    source_path = filesystem.qualify_path(spark, source.folder)
    df = clean_from_raw(source.read().drop("update_id"))
    metadata = _read_source_metadata(database)
    merged_version = version
    changed_df = (
        source.written_after(metadata["merged"])
        if metadata["copy"] == source_path
        else None
    )
    if changed_df is None:
        replace_clean_table(database, df)
    else:
        _register_table_and_views(database)
        if (
            changed_df.count()
            <= _COMPACTION_THRESHOLD * database.read(CLEAN_STORAGE).count()
        ):
            merged_version = metadata["merged"]
            if version != metadata["version"]:
                _write_changes(
                    database,
                    source.newest_after(metadata["version"]).drop("update_id"),
                    version,
                )
        else:
            previous_df = source.read(before=metadata["merged"] + 1, keys=changed_df)
            years = [
                year
                for (year,) in changed_df.union(previous_df)
                .select(PARTITION_COLUMN)
                .distinct()
                .collect()
            ]
            df = arranged(df.where(F.col(PARTITION_COLUMN).isin(years)))
            database.replace_partitions(CLEAN_STORAGE, df, PARTITION_COLUMN, years)
    filesystem.write_text(
        spark,
        _source_metadata_path(database),
        json.dumps({"copy": source_path, "version": version, "merged": merged_version}),
    )
    _define_views(database)


def _write_changes(database: Database, raw: DataFrame, version: int) -> None:
    changes_df = with_day(convert_to_clean_schema(raw)).withColumn(
        _COPY_VERSION, F.lit(version).cast("bigint")
    )
    if _has_unmerged_changes(database):
        database.recover(CLEAN_CHANGES, _CHANGES_SCHEMA, _COPY_VERSION)
        database.replace_partitions(CLEAN_CHANGES, changes_df, _COPY_VERSION, [version])
    else:
        database.replace_table(CLEAN_CHANGES, changes_df, _COPY_VERSION)


def _source_metadata_path(database: Database) -> str:
    return f"{database.folder}/{CLEAN_STORAGE}/{_SOURCE_METADATA_FILE}"


def _read_source_metadata(database: Database) -> dict:
    metadata = json.loads(
        filesystem.read_text(database.spark, _source_metadata_path(database)) or "{}"
    )
    return {"copy": None, "version": None, "merged": metadata.get("version")} | metadata


def _has_unmerged_changes(database: Database) -> bool:
    metadata = _read_source_metadata(database)
    return metadata["version"] != metadata["merged"]


def read_clean_table(database: Database) -> DataFrame:
    """Read the clean table from the catalog."""
    _register_table_and_views(database)
    return database.read(CLEAN_TABLE)


def read_clean_storage(database: Database) -> DataFrame:
    """Read the current clean rows with the storage schema used for lookups."""
    _register_table_and_views(database)
    return database.spark.sql(
        _build_current_rows_query(database, database.read(CLEAN_STORAGE).columns)
    )


def read_summary_view(database: Database) -> DataFrame:
    """Read the clean table's summary view from the catalog."""
    _register_table_and_views(database)
    return database.read(SUMMARY_VIEW)


def count_by_layer(database: Database) -> DataFrame:
    """Return raw, clean and summary row counts per category, with the name of the clean table's warehouse folder."""
    key = "incident_category"
    view_counts = read_summary_view(database).selectExpr(
        key, "total_incidents AS view_rows"
    )
    raw_counts = (
        database.read(RAW_TABLE).groupBy(key).agg(F.count("*").alias("raw_rows"))
    )
    warehouse_dir = F.regexp_extract(
        F.min("_metadata.file_path"), f".*/([^/]+)/{CLEAN_STORAGE}/", 1
    ).alias("folder")
    clean_counts = (
        database.read(CLEAN_TABLE).groupBy(key).agg(F.count("*").alias("clean_rows"))
    )
    clean_counts = clean_counts.withColumn(
        "folder", database.read(CLEAN_STORAGE).agg(warehouse_dir).scalar()
    )
    layer_counts = (
        raw_counts.join(clean_counts, key, "left")
        .join(view_counts, key, "left")
        .fillna(0, ["clean_rows"])
    )
    return layer_counts.select(key, "raw_rows", "clean_rows", "view_rows", "folder")


def _register_table_and_views(database: Database) -> None:
    """Register the table and its views if missing. Without a metastore, this is needed in every session."""
    if not database.has(SUMMARY_VIEW):
        database.recover(CLEAN_STORAGE, STORED, PARTITION_COLUMN)
        _define_views(database)


def _build_current_rows_query(database: Database, columns: list[str]) -> str:
    select_list = ", ".join(columns)
    base_table = database.qualified(CLEAN_STORAGE)
    if not _has_unmerged_changes(database):
        return f"SELECT {select_list} FROM {base_table}"
    database.recover(CLEAN_CHANGES, _CHANGES_SCHEMA, _COPY_VERSION)
    tables = {"years": base_table, "changes": database.qualified(CLEAN_CHANGES)}
    return _MERGE_ON_READ_QUERY.format(
        columns=select_list, version=_COPY_VERSION, is_clean=IS_CLEAN, **tables
    )


def _define_views(database: Database) -> None:
    database.replace_view(
        CLEAN_TABLE, _build_current_rows_query(database, schemas.CLEAN.names)
    )
    database.replace_view(
        SUMMARY_VIEW, _SUMMARY_QUERY.format(clean_table=database.qualified(CLEAN_TABLE))
    )


def create_temp_summary_view(clean_df: DataFrame) -> DataFrame:
    """Create and read a temporary summary view over ``clean_df`` without writing any data."""
    clean_df.createOrReplaceTempView(CLEAN_TABLE)
    spark = clean_df.sparkSession
    spark.sql(_SUMMARY_QUERY.format(clean_table=CLEAN_TABLE)).createOrReplaceTempView(
        SUMMARY_VIEW
    )
    return spark.table(SUMMARY_VIEW)


def read_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and lazily clean the raw incidents in ``data_dir``, so queries benefit from column pruning."""
    return clean_from_raw(read_dataset(spark, data_dir, "incidents_raw"))
