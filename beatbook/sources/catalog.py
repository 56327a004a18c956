"""Manage tables and views in a Spark catalog database."""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from beatbook.sources import filesystem

_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


class FolderConflictError(ValueError):
    """Raised when a database's registered location differs from the configured one."""


def _quote_identifier(identifier: str) -> str:
    if not _IDENTIFIER_PATTERN.fullmatch(identifier):
        raise ValueError(f"not a valid database or table name: {identifier!r}")
    return f"`{identifier}`"


def string_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _build_table_ddl(schema: StructType | None, partition_by: str | None) -> str:
    columns_ddl = f"({schema.toNullable().toDDL()})" if schema else ""
    partition_clause = (
        f"PARTITIONED BY ({_quote_identifier(partition_by)})" if partition_by else ""
    )
    return (
        f"{columns_ddl} USING parquet OPTIONS (compression 'snappy') {partition_clause}"
    )


@dataclass(frozen=True)
class Database:
    """A catalog database and the location of its managed tables. Create instances with :meth:`open`.

    Without a metastore, table metadata is lost when the session ends, but the data files remain. Such tables are
    recovered from their location, so each pipeline stage can run in its own session.
    """

    spark: SparkSession
    name: str
    folder: str

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        name: str,
        folder: str | None = None,
        *,
        relocate: bool = False,
    ) -> "Database":
        """Get or create the database ``name``, located in ``folder`` or by default in the session's warehouse.

        Raises :class:`FolderConflictError` if it is registered elsewhere, so one deployment cannot overwrite another's
        tables. With ``relocate``, it is re-registered at ``folder`` instead and the old files are left in place.
        """
        target_path = folder and filesystem.qualify_path(spark, folder)
        location_clause = (
            f" LOCATION {string_literal(target_path)}" if target_path else ""
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(name)}{location_clause}"
        )
        database = cls(
            spark,
            name,
            filesystem.qualify_path(
                spark, unquote(spark.catalog.getDatabase(name).locationUri)
            ),
        )
        if not target_path or target_path == database.folder:
            return database
        if not relocate:
            raise FolderConflictError(
                f"database {name} lies in {database.folder}, not in {target_path}"
            )
        database._unregister()
        return cls.open(spark, name, folder)

    def qualified(self, table: str) -> str:
        """Return the fully qualified name of a table or view, safely quoted for SQL."""
        return f"{_quote_identifier(self.name)}.{_quote_identifier(table)}"

    def has(self, table: str) -> bool:
        """Return whether the table or view is registered or can be recovered from storage."""
        return self.spark.catalog.tableExists(
            self.qualified(table)
        ) or self._is_forgotten(table)

    def read(self, table: str) -> DataFrame:
        """Read a table or view, recovering the table first if needed."""
        self.recover(table)
        return self.spark.table(self.qualified(table))

    def recover(
        self,
        table: str,
        schema: StructType | None = None,
        partition_by: str | None = None,
    ) -> None:
        """Register a table written by an earlier session if it is missing from the catalog."""
        if self._is_forgotten(table):
            name = self.qualified(table)
            location = string_literal(f"{self.folder}/{table}")
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} {_build_table_ddl(schema, partition_by)} LOCATION {location}"
            )
            if partition_by:
                self._find_partitions(table)

    def declare_external(self, table: str, schema: StructType, path: str) -> DataFrame:
        """Register existing Parquet files as an external table. Re-registering never modifies the files."""
        location = filesystem.qualify_path(
            self.spark, filesystem.require_path(self.spark, path)
        )
        catalog = self.spark.catalog
        name = self.qualified(table)
        if catalog.tableExists(name):
            if catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{name} exists and is no external table; replacing it could destroy its rows"
                )
            self.spark.sql(f"DROP TABLE {name}")
        return catalog.createTable(name, location, "parquet", schema)

    def replace_table(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Write ``df`` as a managed Snappy Parquet table, replacing any table of that name.

        The old table stays readable until the new data is fully staged, and its files are then archived.
        """
        spark = self.spark
        name = self.qualified(table)
        table_path = f"{self.folder}/{table}"
        with filesystem.incoming(spark, table_path) as staging_path:
            df.write.parquet(
                staging_path, partitionBy=partition_by, compression="snappy"
            )
            filesystem.archive_folder(spark, table_path)
            spark.sql(f"DROP TABLE IF EXISTS {name}")
            spark.sql(
                f"CREATE TABLE {name} {_build_table_ddl(df.schema, partition_by)}"
            )
            # CREATE TABLE made an empty table directory; replace it with the staging directory.
            file_system, empty_dir = filesystem.hadoop_path(spark, table_path)
            file_system.delete(empty_dir, False)
            filesystem.rename(spark, staging_path, table_path)
        if partition_by:
            self._find_partitions(table)

    def replace_partitions(
        self, table: str, df: DataFrame, partition_by: str, values: Iterable[int]
    ) -> None:
        """Overwrite the partitions in ``values`` with ``df``, swapping them in one by one after all are staged."""
        spark = self.spark
        table_path = f"{self.folder}/{table}"
        with filesystem.incoming(spark, table_path) as staging_path:
            df.write.parquet(
                staging_path, partitionBy=partition_by, compression="snappy"
            )
            archive_path = filesystem.new_archive_path(spark, table_path)
            for partition in (f"{partition_by}={value}" for value in values):
                for source, target in (
                    (table_path, archive_path),
                    (staging_path, table_path),
                ):
                    if filesystem.exists(spark, f"{source}/{partition}"):
                        filesystem.rename(
                            spark, f"{source}/{partition}", f"{target}/{partition}"
                        )
        self._find_partitions(table)

    def replace_view(self, view: str, query: str) -> None:
        """Create or replace a view."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(view)} AS {query}")

    def _find_partitions(self, table: str) -> None:
        self.spark.sql(f"REPAIR TABLE {self.qualified(table)} SYNC PARTITIONS")

    def _unregister(self) -> None:
        """Drop the database from the catalog, temporarily moving its folder so the drop does not delete the data."""
        backup_path = filesystem.new_sibling_path(self.spark, self.folder)
        folder_exists = filesystem.exists(self.spark, self.folder)
        if folder_exists:
            filesystem.rename(self.spark, self.folder, backup_path)
        try:
            self.spark.sql(f"DROP DATABASE {_quote_identifier(self.name)} CASCADE")
        finally:
            if folder_exists:
                filesystem.rename(self.spark, backup_path, self.folder)

    def _is_forgotten(self, table: str) -> bool:
        is_registered = self.spark.catalog.tableExists(self.qualified(table))
        return not is_registered and filesystem.exists(
            self.spark, f"{self.folder}/{table}"
        )
