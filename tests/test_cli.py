"""Tests for the CLI commands, using a workspace populated by a single refresh from local CSV files."""

import logging
import uuid
from itertools import count

import pyarrow.parquet as pq
import pytest

from beatbook import cli, schemas
from beatbook.registry import get_named_queries
from beatbook.sources.datasets import dataset_path
from tests.builders import csv_text, fields, update, write_parquet


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("cli")


@pytest.fixture(scope="module")
def command(spark, folder):
    """Run a CLI command and return its result. Each run uses a fresh catalog database to simulate a new session."""
    run_ids = count()

    def run(*args: object, root: str = "output") -> list[dict] | None:
        result_path = folder / f"result-{next(run_ids)}"
        common_args = [
            "--root",
            folder / root,
            "--database",
            f"test_{uuid.uuid4().hex}",
            "--save",
            result_path,
        ]
        cli.run(
            spark,
            cli.build_parser().parse_args([*map(str, args), *map(str, common_args)]),
        )
        return pq.read_table(result_path).to_pylist() if result_path.exists() else None

    return run


def get_counts_by_output(inventory: list[dict]) -> dict[str, int]:
    return {row["output"]: row["item_count"] for row in inventory}


@pytest.fixture(scope="module")
def refreshed(command, folder, small_data) -> dict[str, int]:
    (folder / "inbox").mkdir()
    files = pq.read_table(dataset_path(small_data, "incident_csv_files")).sort_by(
        "file_id"
    )
    for file_index, content in enumerate(files["content"].to_pylist()):
        (folder / "inbox" / f"{file_index:06d}.csv").write_bytes(content.encode())
    return get_counts_by_output(command("refresh", folder / "inbox", "--quick"))


def test_stages_rerun_independently_without_duplicating_outputs(
    command, refreshed, caplog
):
    command("analyse")
    assert {row["status"] for row in command("publish")} == {"written"}
    with caplog.at_level(logging.INFO, "beatbook"):
        assert get_counts_by_output(command("inventory")) == refreshed
    assert "weighted_f1" in caplog.text


def test_empty_workspace_has_no_outputs(command):
    assert set(get_counts_by_output(command("inventory", root="empty")).values()) == {0}


def test_batch_and_streaming_scores_match_for_saved_model(command, folder, refreshed):
    exports_path = folder / "exports"
    write_parquet(
        exports_path / "1.parquet",
        [update(1, 1), update(1, 1), update(2, 2, latitude=None)],
        schemas.UPDATES,
    )
    (batch_row,) = command("score", exports_path, "--model", "linear_svc")
    (stream_row,) = command("stream", "scores", exports_path, "--model", "linear_svc")
    assert batch_row == stream_row | {"probability": None}


def test_updates_propagate_to_clean_table(command, folder):
    (folder / "day.csv").write_text(csv_text([fields(1), fields(2), ["short"]]))
    assert [
        (row["record_count"], row["malformed_count"])
        for row in command("check", folder / "day.csv")
    ] == [(3, 1)]
    command("ingest", folder / "day.csv", root="daily")
    exports_path = write_parquet(
        folder / "day.parquet", [update(1, 2, latitude=None)], schemas.UPDATES
    )
    command("update", exports_path, folder / "copy", root="daily")
    counts = get_counts_by_output(command("inventory", root="daily"))
    assert (counts["raw"], counts["clean"]) == (2, 1)

    metrics = command("catch-up", exports_path, root="daily")
    totals = {
        row["delivery"]: row["value"]
        for row in metrics
        if row["measure"] == "total_incidents"
    }
    assert totals == {"initial": 2, "2021-03": 1}


def test_updates_and_streams_resume_from_latest_load(command, folder):
    exports_path = folder / "corrections"
    write_parquet(exports_path / "1.parquet", [update(1, 9)], schemas.UPDATES)
    for row_count in (2, 5):
        (folder / "load.csv").write_text(csv_text(map(fields, range(row_count))))
        command("ingest", folder / "load.csv", root="reloaded")
        command("update", exports_path, folder / "reloaded-copy", root="reloaded")
        assert (
            get_counts_by_output(command("inventory", root="reloaded"))["clean"]
            == row_count + 1
        )
        assert (
            len(command("stream", "clean", exports_path, root="reloaded"))
            == row_count + 1
        )
    assert len(command("superseded", root="reloaded")) == 6


def test_named_queries_are_runnable_and_documented(command, empty_data):
    assert [
        row["total_incidents"] for row in command("query", "summary_stats", empty_data)
    ] == [0]
    assert all(query.__doc__ for query in get_named_queries().values())


def test_command_fails_before_writing_on_missing_input_or_settings(
    command, folder, monkeypatch
):
    monkeypatch.delenv("BEATBOOK_JDBC_URL", raising=False)
    with pytest.raises(FileNotFoundError):
        command("refresh", folder / "nothing", root="untouched")
    with pytest.raises(cli.SettingsError, match="BEATBOOK_JDBC_URL"):
        command("import", "incidents", root="untouched")
    assert not (folder / "untouched").exists()
