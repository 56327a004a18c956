"""Versioned Parquet tables with atomic commits and upserts that avoid a full rewrite."""

import re
import uuid
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from beatbook import schemas
from beatbook.sources import filesystem
from beatbook.sources.buckets import read_buckets, write_buckets
from beatbook.sources.literals import create_empty_df

_SNAPSHOT = "snapshot"
_ADDITIONS = "additions"
_CHANGES = "changes"
_FOLDER_NAME_PATTERN = re.compile(
    rf"(\d{{10}})-({_SNAPSHOT}|{_ADDITIONS}|{_CHANGES})-\w+(?:-(\d+)-buckets)?"
)
_WRITE_OPTIONS = {
    "compression": "snappy",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


class _Commit(NamedTuple):
    version: int
    kind: str
    buckets: int
    folder: str


@dataclass(frozen=True)
class VersionedTable:
    """A single-writer, merge-on-read table stored as a folder of numbered Parquet commits.

    A commit is a full snapshot or a delta of appended or upserted rows, and becomes visible only once Spark has
    written its ``_SUCCESS`` marker. Readers merge the latest snapshot with subsequent deltas. An interrupted job
    therefore leaves the table unchanged, and an upsert writes only its own rows. After ``compact_after`` deltas,
    the next commit compacts the table into a new snapshot, which keeps reads cheap.

    Upserts require a ``key``. Snapshots of a keyed table are bucketed on the key, so neither a read nor a lookup
    shuffles them, however many keys have changed.

    Writes at or below the current version are ignored, which makes replaying a streaming batch idempotent.
    This class never deletes data: :meth:`superseded_folders` lists what a retention job may remove.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    key: str | None = None
    compact_after: int = 30

    def version(self) -> int | None:
        """Return the latest committed version, or None if there are no commits."""
        commits = self._live_writes()
        return commits[-1].version if commits else None

    def read(
        self, *, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state ``before`` a version, optionally filtered to the given ``keys``."""
        return self._resolve(self._live_writes(before), keys)

    def written_after(self, version: int) -> DataFrame | None:
        """Return all rows appended or upserted after ``version``, or None if a later snapshot hides those changes."""
        later_commits = [
            commit for commit in self._live_writes() if commit.version > version
        ]
        if any(commit.kind == _SNAPSHOT for commit in later_commits):
            return None
        return (
            self._scan(later_commits, self.schema)
            if later_commits
            else create_empty_df(self.spark, self.schema)
        )

    def newest_after(self, version: int) -> DataFrame:
        """Return the latest state of each row written after ``version``, without reading earlier commits."""
        return self._resolve(
            [commit for commit in self._live_writes() if commit.version > version]
        )

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``df``."""
        self._store(df, version, _SNAPSHOT)

    def append(self, df: DataFrame, version: int | None = None) -> None:
        """Append ``df``, whose keys must not already exist in the table. Appends add no join at read time."""
        self._store(df, version, _ADDITIONS)

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Insert ``df``, replacing any existing rows with the same keys. Keys must be unique within ``df``."""
        if self.key is None:
            raise ValueError(f"{self.folder} has no key to correct rows by")
        self._store(df, version, _CHANGES)

    def superseded_folders(self) -> list[str]:
        """List the commit folders older than the latest snapshot, which new readers no longer need."""
        commits = self._live_writes()
        return [
            commit.folder
            for commit in self._all_writes()
            if commits and commit.version < commits[0].version
        ]

    def _all_writes(self) -> list[_Commit]:
        matches = filter(
            None,
            map(
                _FOLDER_NAME_PATTERN.fullmatch,
                filesystem.list_child_names(self.spark, self.folder),
            ),
        )
        return [
            _Commit(
                int(match[1]), match[2], int(match[3] or 0), f"{self.folder}/{match[0]}"
            )
            for match in matches
        ]

    def _live_writes(self, before: int | None = None) -> list[_Commit]:
        """Return the latest committed snapshot, followed by the deltas committed after it."""
        live_commits = []
        for commit in reversed(self._all_writes()):
            if (before is None or commit.version < before) and filesystem.exists(
                self.spark, f"{commit.folder}/_SUCCESS"
            ):
                live_commits.append(commit)
                if commit.kind == _SNAPSHOT:
                    break
        return live_commits[::-1]

    def _resolve(
        self,
        commits: list[_Commit],
        keys: DataFrame | None = None,
        without: DataFrame | None = None,
    ) -> DataFrame:
        """Merge ``commits`` into one DataFrame. Parts are joined separately, since a union would lose the bucketing."""
        if not commits:
            return create_empty_df(self.spark, self.schema)
        snapshot, additions, changes = (
            [commit for commit in commits if commit.kind == kind]
            for kind in (_SNAPSHOT, _ADDITIONS, _CHANGES)
        )

        def scan_filtered(group: list[_Commit], schema: StructType) -> DataFrame:
            return self._by_keys(
                self._by_keys(self._scan(group, schema), keys, "left_semi"),
                without,
                "left_anti",
            )

        parts = [
            scan_filtered(group, self.schema)
            for group in (snapshot, additions)
            if group
        ]
        if changes:
            changes_df = scan_filtered(
                changes, schemas.alter_schema(self.schema, _version=schemas.BIGINT)
            )
            latest_df = self._newest(changes_df) if len(changes) > 1 else changes_df
            parts = [
                latest_df.drop("_version"),
                *(self._by_keys(part, changes_df, "left_anti") for part in parts),
            ]
        return reduce(DataFrame.unionByName, parts)

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        """Return the latest row for each key.

        Keys are unique within a commit, so a window is safe, and it shuffles only the columns the reader selects.
        """
        row_number = F.row_number().over(
            Window.partitionBy(self.key).orderBy(F.desc("_version"))
        )
        return changes_df.withColumn("_age", row_number).where("_age = 1").drop("_age")

    def _scan(self, commits: list[_Commit], schema: StructType) -> DataFrame:
        if commits[0].buckets:
            return read_buckets(
                self.spark, commits[0].folder, schema, self.key, commits[0].buckets
            )
        return self.spark.read.schema(schema).parquet(
            *(commit.folder for commit in commits)
        )

    def _by_keys(self, df: DataFrame, keys: DataFrame | None, how: str) -> DataFrame:
        """Filter ``df`` with a hash join on the distinct ``keys``, which avoids key skew and sorting stored rows."""
        if keys is None:
            return df
        return df.join(
            keys.select(self.key).distinct().hint("shuffle_hash"), self.key, how
        ).select(df.columns)

    def _store(self, df: DataFrame, version: int | None, kind: str) -> None:
        commits = self._live_writes()
        next_version = commits[-1].version + 1 if commits else 0
        version = next_version if version is None else version
        if version < next_version:
            return
        df = df.select(self.schema.names)
        if kind != _SNAPSHOT and not 0 < len(commits) <= self.compact_after:
            df = df.unionByName(
                self._resolve(commits, without=df if kind == _CHANGES else None)
            )
            kind = _SNAPSHOT
        elif kind == _CHANGES:
            df = df.withColumn("_version", F.lit(version).cast("bigint"))

        # Use a unique folder per attempt, so partial output from a failed attempt never blocks a retry.
        folder = f"{self.folder}/{version:010d}-{kind}-{uuid.uuid4().hex[:8]}"
        if kind == _SNAPSHOT and self.key:
            num_buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            write_buckets(
                df,
                f"{folder}-{num_buckets}-buckets",
                self.key,
                num_buckets,
                **_WRITE_OPTIONS,
            )
        else:
            df.write.options(**_WRITE_OPTIONS).parquet(folder)
