"""Check that approximate results are within their stated error bounds of exact values computed in Python."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from beatbook.plans.cases.queries import approx_delay_percentiles, approx_distinct_cases
from beatbook.plans.places.corners import estimate_frequent_intersections
from beatbook.plans.places.queries import approx_busy_intersections, hotspot_centers
from beatbook.plans.quality.queries import approx_column_cardinality
from beatbook.sources.datasets import dataset_path
from tests.compare import collect_tuples


@pytest.fixture(scope="module", params=["large_data", "awkward_data", "empty_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def raw(data_dir) -> list[dict]:
    return pq.read_table(dataset_path(data_dir, "incidents_raw")).to_pylist()


@pytest.fixture(scope="module")
def located(raw) -> list[dict]:
    return [row for row in raw if None not in (row["latitude"], row["longitude"])]


def get_district(row: dict) -> str:
    return "Unknown" if row["police_district"] is None else row["police_district"]


def test_column_cardinality(spark, data_dir, raw):
    actual = collect_tuples(approx_column_cardinality(spark, data_dir))
    assert len(actual) == 27
    for column_name, null_count, estimate in actual:
        values = [row[column_name] for row in raw]
        assert null_count == values.count(None)
        assert estimate == pytest.approx(len(set(values) - {None}), rel=0.05)


def test_distinct_cases_with_subtotals(spark, data_dir, located):
    groups = defaultdict(list)
    for row in located:
        if row["incident_datetime"] is not None:
            month = f"{datetime(1970, 1, 1) + timedelta(milliseconds=row['incident_datetime']):%Y-%m}"
            groups["district_month", get_district(row), month].append(
                row["incident_number"]
            )
            groups["district", get_district(row), "ALL"].append(row["incident_number"])
            groups["month", "ALL", month].append(row["incident_number"])
            groups["total", "ALL", "ALL"].append(row["incident_number"])
    assert sorted(collect_tuples(approx_distinct_cases(spark, data_dir))) == [
        (*key, len(cases), pytest.approx(len(set(cases) - {None}), rel=0.05))
        for key, cases in sorted(groups.items())
    ]


def test_delay_percentiles(spark, data_dir, located):
    groups = defaultdict(list)
    for row in located:
        timestamps = row["incident_datetime"], row["report_datetime"]
        if None not in timestamps and timestamps[0] <= timestamps[1]:
            groups[get_district(row), row["incident_year"]].append(
                timestamps[1] - timestamps[0]
            )

    actual = collect_tuples(approx_delay_percentiles(spark, data_dir))
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, len(delays)) for key, delays in groups.items()
    )
    for district, year, count, *estimates in actual:
        delays = sorted(groups[district, year])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(1, math.floor((quantile - 0.005) * count))
            max_rank = min(count, math.ceil((quantile + 0.005) * count))
            assert delays[min_rank - 1] <= estimate <= delays[max_rank - 1]


def assert_heavy_hitter_estimates(actual: list[tuple], counts: Counter) -> None:
    total = counts.total()
    assert {cnn for cnn, count in counts.items() if count >= 0.002 * total} <= {
        row[0] for row in actual
    }
    for cnn, estimate, total_rows in actual:
        assert total_rows == total and counts[cnn] >= 0.001 * total
        assert abs(estimate - counts[cnn]) <= 0.001 * total


def test_frequent_intersections(spark, data_dir, located):
    counts = Counter(row["cnn"] for row in located if row["cnn"] is not None)
    assert_heavy_hitter_estimates(
        collect_tuples(approx_busy_intersections(spark, data_dir)), counts
    )


def test_frequent_intersections_when_cardinality_exceeds_sketch_capacity(spark):
    cnn_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 331 = 0 THEN -2 WHEN id % 677 = 0 THEN -3 ELSE id END AS cnn"
    intersections_df = spark.range(0, 300_000, 1, 6).selectExpr(cnn_expr)
    assert_heavy_hitter_estimates(
        collect_tuples(estimate_frequent_intersections(intersections_df)),
        Counter(intersections_df.toArrow()["cnn"].to_pylist()),
    )


def test_hotspot_centers_match_twenty_kmeans_iterations(spark, data_dir, located):
    initial_centers = (
        pq.read_table(dataset_path(data_dir, "district_centroids"))
        .sort_by("police_district")
        .to_pylist()
    )
    centers, points = (
        np.array([[r["latitude"], r["longitude"]] for r in rows])
        for rows in (initial_centers, located)
    )
    clusters = []
    for _ in range(20 if located else 0):
        assignments = ((points[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1)
        clusters = [
            points[assignments == cluster_id] for cluster_id in range(len(centers))
        ]
        centers = np.array(
            [
                cluster.mean(axis=0) if len(cluster) else old_center
                for cluster, old_center in zip(clusters, centers, strict=True)
            ]
        )

    actual = sorted(collect_tuples(hotspot_centers(spark, data_dir)))
    assert sum(size for *_, size in actual) == len(located)
    assert actual == [
        (
            initial_center["police_district"],
            *(pytest.approx(degrees, rel=1e-10) for degrees in center),
            len(cluster),
        )
        for initial_center, center, cluster in zip(
            initial_centers, centers, clusters, strict=True
        )
    ]
