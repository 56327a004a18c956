"""Tests for versioned tables, the catalog, report files, databases and scratch space."""

import uuid
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType
from beatbook.sources import scratch
from beatbook.sources.catalog import Database, FolderConflictError
from beatbook.sources.versioned import VersionedTable
from tests.builders import create_df
from tests.compare import get_shuffle_columns, collect_tuples

KEY_VALUE_SCHEMA = "row_id bigint, value string"


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    return VersionedTable(
        spark,
        str(tmp_path / "table"),
        StructType.fromDDL(KEY_VALUE_SCHEMA),
        key="row_id",
        compact_after=2,
    )


def test_upserts_are_merged_on_read_until_compaction(spark, table):
    assert table.version() is None and table.read().isEmpty()
    expected = {}
    for changes in ({1: "a", 2: "b"}, {2: None, 3: "c"}, {3: "d"}, {1: "e"}, {4: "f"}):
        table.upsert(create_df(spark, changes.items(), KEY_VALUE_SCHEMA))
        expected |= changes
        assert sorted(collect_tuples(table.read())) == sorted(expected.items())
    assert table.version() == 4
    assert len(table.superseded_folders()) == 3
    assert collect_tuples(
        table.read(
            before=2, keys=create_df(spark, [(3, None), (3, None)], KEY_VALUE_SCHEMA)
        )
    ) == [(3, "c")]


def test_reads_and_lookups_do_not_shuffle_snapshot(spark, table, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    table.replace(spark.range(1_000).selectExpr("id AS row_id", "'old' AS value"))
    table.append(create_df(spark, [(-1, "added")], KEY_VALUE_SCHEMA))
    assert get_shuffle_columns(table.read()) == []

    # Expect three shuffles: the changed keys for the snapshot join, then the appended rows and those keys for their join.
    table.upsert(create_df(spark, [(3, "new"), (-1, "new")], KEY_VALUE_SCHEMA))
    assert sorted(map(sorted, get_shuffle_columns(table.read()))) == [
        ["row_id"],
        ["row_id"],
        ["row_id", "value"],
    ]
    assert sorted(collect_tuples(table.read().groupBy("value").count())) == [
        ("new", 2),
        ("old", 999),
    ]

    skewed_keys_df = spark.range(0, 9_000, 1, 4).selectExpr("3 + id DIV 8999 AS row_id")
    assert get_shuffle_columns(table.read(before=1, keys=skewed_keys_df)) == [
        {"row_id"}
    ]
    assert sorted(collect_tuples(table.read(keys=skewed_keys_df))) == [
        (3, "new"),
        (4, "old"),
    ]


def test_second_database_root_does_not_overwrite_first(spark, tmp_path):
    database_name = f"test_{uuid.uuid4().hex}"
    first_root = str(tmp_path / "the first%20")
    second_root = str(tmp_path / "second")
    Database.open(spark, database_name, first_root).replace_table(
        "pairs", create_df(spark, [(1, "first")], KEY_VALUE_SCHEMA)
    )
    with pytest.raises(FolderConflictError):
        Database.open(spark, database_name, second_root)
    relocated_db = Database.open(spark, database_name, second_root, relocate=True)
    assert not relocated_db.has("pairs")
    relocated_db.replace_table(
        "pairs", create_df(spark, [(2, "second")], KEY_VALUE_SCHEMA)
    )
    assert collect_tuples(
        Database.open(spark, database_name, first_root, relocate=True).read("pairs")
    ) == [(1, "first")]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(create_df(spark, [(1, "kept")], KEY_VALUE_SCHEMA))
    failing_df = spark.range(0, 4, 1, 2).selectExpr(
        "id AS row_id", "if(id = 3, raise_error('stop'), 'lost') AS value"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert collect_tuples(table.read()) == [(1, "kept")]
    table.replace(create_df(spark, [(2, "next")], KEY_VALUE_SCHEMA))
    assert collect_tuples(table.read()) == [(2, "next")]


def test_upsert_ignores_replayed_version(spark, table):
    for value in ("first", "replayed"):
        table.upsert(create_df(spark, [(1, value)], KEY_VALUE_SCHEMA), version=7)
    assert collect_tuples(table.read()) == [(1, "first")]


def test_new_catalog_database_discovers_existing_tables(spark, tmp_path):
    def open_new_database() -> Database:
        return Database.open(
            spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "ware house")
        )

    open_new_database().replace_table(
        "pairs", create_df(spark, [(1, "old")], KEY_VALUE_SCHEMA)
    )
    open_new_database().replace_table(
        "pairs", create_df(spark, [(2, "new")], KEY_VALUE_SCHEMA)
    )
    assert collect_tuples(open_new_database().read("pairs")) == [(2, "new")]
    assert not open_new_database().has("other")


def test_rejects_sql_injection_in_database_name(spark):
    with pytest.raises(ValueError, match="not a valid"):
        Database.open(spark, "a; DROP DATABASE b")


@pytest.fixture
def name_shared_folder(spark, monkeypatch):
    """Makes the session answer as if it had been started with another ``spark.checkpoint.dir``, or with none."""
    original_get = spark.conf.get

    def patch_checkpoint_dir(checkpoint_dir: str | None) -> None:
        monkeypatch.setattr(
            spark.conf,
            "get",
            lambda key, *args: (
                checkpoint_dir if "checkpoint" in key else original_get(key, *args)
            ),
        )
        monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
        monkeypatch.setattr(scratch, "_folders_in_use", set())

    return patch_checkpoint_dir


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_files(
    spark, tmp_path, name_shared_folder
):
    name_shared_folder(str(tmp_path))
    (tmp_path / "of-another-job").mkdir()
    materialized_df = scratch.materialize(spark.range(3), "numbers")
    assert materialized_df.count() == 3 and all(
        str(tmp_path) in file for file in materialized_df.inputFiles()
    )
    scratch.cleanup_scratch(spark)
    assert [path.name for path in tmp_path.iterdir()] == ["of-another-job"]


def test_scratch_requires_checkpoint_dir_on_cluster(
    spark, monkeypatch, name_shared_folder
):
    name_shared_folder(None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(spark, "anything")
