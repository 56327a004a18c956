"""Streaming jobs match their equivalent SQL for any batching and order, across restarts and replayed batches."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from beatbook.plans.training.scoring import train_scoring_model
from beatbook.plans.warehouse.clean import read_clean
from beatbook.registry import build_equivalent_sql
from beatbook.sources.datasets import stream_files
from beatbook.sources.versioned import VersionedTable
from beatbook.streaming.job import StreamingJob
from beatbook.streaming.tables import ScoringJob
from beatbook.streaming.totals import DailyDistrictCountsJob, ResolutionRatesJob
from tests import awkward
from tests.builders import update, write_parquet
from tests.compare import assert_same_table, run_duckdb_query, collect_tuples


def run_batches(job: StreamingJob, input_dir: Path, *batches: list[dict]):
    """Write each batch as a Parquet file, restart the job to process it, and return the final output."""
    for batch in batches:
        write_parquet(
            input_dir / f"{len(list(input_dir.glob('*')))}.parquet",
            batch,
            job.input_schema,
        )
        job.catch_up(stream_files(job.spark, str(input_dir), job.input_schema))
    return job.read()


@pytest.fixture
def assert_matches_sql(tmp_path, awkward_data):
    """Return a function that asserts a job's output matches its equivalent SQL.

    The input table is streamed in three interleaved batches; the last duplicates some rows from the first.
    """

    def check(job: StreamingJob, table_name: str, query_name: str) -> None:
        rows = awkward.build_tables()[table_name]
        result_df = run_batches(
            job, tmp_path / "inbox", rows[1::3], rows[2::3], rows[::3] + rows[1::6]
        )
        assert_same_table(
            result_df.toArrow(),
            run_duckdb_query(awkward_data, build_equivalent_sql(query_name)),
        )

    return check


def test_daily_counts_match_sql(spark, tmp_path, assert_matches_sql):
    job = DailyDistrictCountsJob(spark, str(tmp_path / "job"))
    assert_matches_sql(job, "incident_updates", "stream_daily_district_counts")


def test_resolution_rates_match_sql(spark, tmp_path, assert_matches_sql):
    assert_matches_sql(
        ResolutionRatesJob(spark, str(tmp_path / "job")),
        "incident_updates",
        "stream_resolution_rates",
    )


def test_scores_match_sql(spark, tmp_path, awkward_data, assert_matches_sql):
    train_scoring_model(read_clean(spark, awkward_data), 10, str(tmp_path / "model"))
    job = ScoringJob(spark, str(tmp_path / "job"), str(tmp_path / "model"))
    assert_matches_sql(job, "incident_updates", "stream_score_incidents")


def test_batch_replay_is_idempotent_after_failure_between_writes(
    spark, tmp_path, monkeypatch
):
    def fail_write(*_):
        raise OSError("stopped")

    job_dir = str(tmp_path / "job")
    input_dir = tmp_path / "inbox"
    run_batches(
        ResolutionRatesJob(spark, job_dir),
        input_dir,
        [update(1, 1, incident_category="Fraud"), update(2, 2)],
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(VersionedTable, "replace", fail_write)
        run_batches(
            ResolutionRatesJob(spark, job_dir),
            input_dir,
            [update(3, 1, resolution="Arrest")],
        )

    resumed_job = ResolutionRatesJob(spark, job_dir)
    assert collect_tuples(
        resumed_job.catch_up(
            stream_files(spark, str(input_dir), resumed_job.input_schema)
        )
    ) == [("Theft", 2, 1, 50.0)]
