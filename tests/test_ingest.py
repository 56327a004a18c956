"""Tests for the ingest stage and daily updates. The invalid records are synthetic."""

import csv
import io
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from beatbook import schemas
from beatbook.plans.ingest import updates
from beatbook.registry import build_equivalent_sql
from beatbook.sources.scratch import materialize
from tests.builders import incident, create_df_from_dicts, update, write_parquet
from tests.compare import collect_tuples


@pytest.mark.parametrize(
    ("apply", "counts", "expected"),
    [
        (
            updates.insert_unknown,
            (1, 0, 1),
            [(1, "stored", None), (2, "stored", None), (3, "new", 5)],
        ),
        (
            updates.merge_latest,
            (1, 1, 0),
            [(1, "stored", None), (2, None, 7), (3, "corrected", 6)],
        ),
    ],
)
def test_updates_are_idempotent_and_ignore_stale_records(
    spark, tmp_path, apply, counts, expected
):
    raw_path = write_parquet(
        tmp_path / "raw.parquet",
        [incident(key, resolution="stored") for key in (1, 2)],
        schemas.RAW,
    )
    exports = [
        update(6, 3, resolution="corrected"),
        update(5, 3, resolution="new"),
        update(7, 2, resolution=None),
    ]

    def apply_batch(rows: list[dict]) -> updates.UpdateCounts:
        return apply(
            updates.open_incidents_table(spark, raw_path, str(tmp_path)),
            create_df_from_dicts(spark, rows, schemas.UPDATES),
        )

    assert apply_batch(exports * 2) == counts
    assert apply_batch([exports[0], update(1, 2, resolution="stale")]) == (0, 0, 2)
    table = updates.open_incidents_table(spark, raw_path, str(tmp_path))
    assert (
        sorted(collect_tuples(table.read().select("row_id", "resolution", "update_id")))
        == expected
    )
