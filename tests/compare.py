"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

import io
import math
import re
from collections.abc import Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from beatbook.registry import get_named_queries
from beatbook.sources.datasets import DATASETS, dataset_path


@contextmanager
def running(
    spark: SparkSession, data_dirs: Mapping[str, str]
) -> Iterator[dict[str, Future[pa.Table]]]:
    """Run each named query on its data directory, concurrently because a small query leaves most cores idle."""

    def run_query(name: str) -> pa.Table:
        return get_named_queries()[name](spark, data_dirs[name]).toArrow()

    pool = ThreadPoolExecutor(max_workers=6)
    try:
        yield {name: pool.submit(run_query, name) for name in data_dirs}
    finally:
        pool.shutdown(cancel_futures=True)


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in DATASETS:
            path = Path(dataset_path(data_dir, name))
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return pa.table(connection.sql(sql))


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries without applying the local time zone to naive timestamps."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row.values()) for row in collect_dicts(df)]


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and order match, and that rows match in any order."""
    assert [(field.name, _type_name(field.type)) for field in actual.schema] == [
        (field.name, _type_name(field.type)) for field in expected.schema
    ]
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order, comparing floats with a small tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert actual_row.keys() == expected_row.keys()
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in expected_row
            if not _is_close(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"(found, expected) {mismatches} in {expected_row}"


def _type_name(arrow_type: pa.DataType) -> str:
    return (
        f"list<{arrow_type.value_type}>"
        if pa.types.is_list(arrow_type)
        else str(arrow_type)
    )


def _sort_key(row: dict) -> tuple:
    values = [row[name] for name in sorted(row)]
    exact_values = [value for value in values if not isinstance(value, float | list)]
    return (
        repr(exact_values),
        [round(value, 6) for value in values if isinstance(value, float)],
        [v is None for v in values],
    )


def _is_close(found, wanted) -> bool:
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted


def get_shuffle_columns(df: DataFrame) -> list[set[str]]:
    """Return the input columns of each shuffle exchange in the physical plan."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)$", plan.getvalue(), re.MULTILINE
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]
