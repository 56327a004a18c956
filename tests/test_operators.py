"""Compare operators against brute force. Thresholds are lowered so small inputs exercise the large-input code paths."""

import statistics
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from beatbook.operators.bounded import collect_bounded
from beatbook.operators.components import LOCAL_EDGE_THRESHOLD, with_components
from beatbook.operators.kmeans import Center, refine_centers
from beatbook.operators.neighbors import find_nearest_neighbors
from beatbook.operators.partitioning import repartition_if_needed
from beatbook.operators.polygons import join_points_to_polygons
from beatbook.operators.quantiles import compute_exact_medians
from beatbook.operators.ranking import with_row_number
from beatbook.operators.skew import salted_join
from beatbook.operators.trailing import with_trailing_counts
from beatbook.operators.versions import first_per_key, last_per_key
from tests.builders import create_df
from tests.compare import collect_tuples


def count_rows_per_partition(df) -> list[int]:
    return list(
        Counter(
            partition_id
            for (partition_id,) in collect_tuples(df.select(F.spark_partition_id()))
        ).values()
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "numbers")) == 3
    with pytest.raises(ValueError, match="more than 3 numbers"):
        collect_bounded(spark.range(4), 3, "numbers")


def test_repartitions_only_inputs_with_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    assert (
        len(
            count_rows_per_partition(
                repartition_if_needed(spark.range(0, 100 * parallelism, 1, 1), "id")
            )
        )
        == parallelism
    )
    many_partitions_df = spark.range(0, 1000, 1, 10 * parallelism)
    assert repartition_if_needed(many_partitions_df, "id") is many_partitions_df


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_splits_hot_key(spark, set_conf, how):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.enabled", False)
    skewed_df = spark.range(30_000).selectExpr(
        "nullif(if(id < 20000, 0, id DIV 10), 2500) AS key", "id"
    )
    lookup_df = spark.range(2_800).selectExpr(
        "id AS key", "explode(array('a', 'b')) AS name"
    )
    joined_df = salted_join(skewed_df, lookup_df, ["key"], how, rows_per_slice=500)
    assert Counter(collect_tuples(joined_df)) == Counter(
        collect_tuples(skewed_df.join(lookup_df, "key", how))
    )
    partition_sizes = count_rows_per_partition(joined_df)
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_first_and_last_per_key_keep_entire_row_including_nulls(spark):
    df = create_df(
        spark,
        [(1, 2, None), (1, 1, "old"), (1, 2, None), (2, 5, "only")],
        "k int, version int, v string",
    )
    assert sorted(collect_tuples(first_per_key(df, "k", "version"))) == [
        (1, 1, "old"),
        (2, 5, "only"),
    ]
    assert sorted(collect_tuples(last_per_key(df, "k", "version"))) == [
        (1, 2, None),
        (2, 5, "only"),
    ]


@pytest.mark.parametrize("rows_per_window", [40, 1000])
@pytest.mark.parametrize("groups", [[], ["g"]])
def test_rows_are_numbered_within_their_group(spark, groups, rows_per_window):
    rng = Random(1)
    rows = [
        (rng.choice(["a", "a", "b", None]), value)
        for value in rng.sample(range(1000), 200)
    ]
    numbered_df = with_row_number(
        create_df(spark, rows, "g string, v int"),
        groups,
        [F.desc("v")],
        "n",
        rows_per_window,
    )
    expected = {
        (g, v, sum(w >= v and (h == g or not groups) for h, w in rows)) for g, v in rows
    }
    assert Counter(collect_tuples(numbered_df)) == Counter(expected)


@pytest.mark.parametrize("bucket_width", [1, 8, 2**20])
def test_medians_are_exact(spark, bucket_width):
    rng = Random(2)
    groups = {
        size: [rng.choice((5, rng.randrange(-40, 400))) for _ in range(size)]
        for size in range(1, 30)
    }
    groups[0] = [0, 2**40]
    counts = [
        (group, value, count)
        for group, values in groups.items()
        for value, count in Counter(values).items()
    ]
    medians_df = compute_exact_medians(
        create_df(spark, counts, "g int, v bigint, count bigint"),
        "g",
        "v",
        bucket_width,
    )
    assert dict(collect_tuples(medians_df)) == {
        group: statistics.median(values) for group, values in groups.items()
    }


@pytest.mark.parametrize("finish_edges", [60, LOCAL_EDGE_THRESHOLD])
def test_connected_components_of_chain_star_and_random_graphs(spark, finish_edges):
    rng = Random(3)
    chain = rng.sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((300, leaf) for leaf in range(200, 300)),
        *((rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(60)),
        *((600, 600), (601, 602), (602, 601)),
    ]
    components = {node: {node} for node in range(-100, 610)}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))

    nodes_df = create_df(
        spark, [(node, 2) for node in components], "node bigint, weight bigint"
    )
    actual_df = with_components(
        nodes_df, create_df(spark, edges, "a bigint, b bigint"), finish_edges
    )
    assert sorted(collect_tuples(actual_df)) == [
        (node, 2, min(component), len(component), 2 * len(component))
        for node, component in components.items()
    ]


def test_trailing_counts_at_window_boundaries(spark):
    rng = Random(4)
    times = [*range(-25, 25), 500, 510, 511, 9000]
    events = [
        (n, rng.choice([1, 1, 2, 3]), rng.choice("ab"), rng.choice(times))
        for n in range(300)
    ]

    def compute_expected(event_id, key, category, event_time):
        prior_events = [
            (event_time - t, c) for _, k, c, t in events if k == key and t < event_time
        ]
        recent_categories = [c for age, c in prior_events if age <= 10]
        return (
            event_id,
            len(recent_categories),
            recent_categories.count(category),
            min((age for age, _ in prior_events), default=None),
        )

    counts_df = with_trailing_counts(
        create_df(spark, events, "n int, k int, c string, t bigint"), "k", "c", "t", 10
    )
    actual = collect_tuples(
        counts_df.select("n", "recent_count", "recent_same_kind", "since_previous")
    )
    assert sorted(actual) == [compute_expected(*event) for event in events]


def test_points_join_to_containing_polygons_of_any_size(spark):
    rng = Random(5)

    def sample_point(radius):
        return rng.uniform(-radius, radius), rng.uniform(-radius, radius)

    def contains_point(ring, y, x):
        edges = zip(ring, ring[1:] + ring[:1], strict=True)
        return (
            sum(
                (a > y) != (c > y) and x < b + (d - b) * (y - a) / (c - a)
                for (a, b), (c, d) in edges
            )
            % 2
        )

    rings = [
        [sample_point(radius) for _ in range(vertex_count)]
        for radius in (0.001, 0.3, 80)
        for vertex_count in (2, 3, 5, 40)
    ]
    points = [
        (point_id, *sample_point(rng.choice((0.001, 0.3, 80))))
        for point_id in range(400)
    ]
    ring_type = "array<struct<latitude: double, longitude: double>>"
    joined_df = join_points_to_polygons(
        create_df(spark, points, "point int, latitude double, longitude double"),
        create_df(spark, enumerate([*rings, None]), f"zone int, ring {ring_type}"),
        "ring",
    )
    expected = [
        (point, zone)
        for point, y, x in points
        for zone, ring in enumerate(rings)
        if contains_point(ring, y, x)
    ]
    assert sorted(collect_tuples(joined_df.select("point", "zone"))) == expected


def test_refine_centers_matches_lloyds_algorithm(spark):
    rng = Random(6)
    points = [(rng.uniform(0, 4), rng.uniform(0, 4)) for _ in range(100)] + [
        (1.0, 1.0)
    ] * 50
    initial_centers = [
        Center("b", 0.0, 0.0),
        Center("a", 0.0, 0.0),
        Center("c", 1e-05, 3.0),
        Center("far", 90.0, 90.0),
    ]

    centers = sorted(initial_centers)
    for _ in range(4):
        clusters = {center: [] for center in centers}
        for y, x in points:
            distances = [
                (y - center.latitude) ** 2 + (x - center.longitude) ** 2
                for center in centers
            ]
            clusters[centers[distances.index(min(distances))]].append((y, x))
        centers = [
            (
                Center(
                    old_center.name,
                    *map(statistics.fmean, zip(*cluster, strict=True)),
                    len(cluster),
                )
                if cluster
                else old_center._replace(size=0)
            )
            for old_center, cluster in clusters.items()
        ]

    actual = refine_centers(
        create_df(spark, points, "latitude double, longitude double"),
        initial_centers,
        4,
    )
    assert actual == [pytest.approx(center) for center in centers]


@pytest.mark.parametrize(
    ("dimensions", "k", "region_points"), [(2, 1, 64), (2, 6, 1_000), (5, 6, 200)]
)
def test_nearest_neighbors_with_ties_across_regions(
    spark, dimensions, k, region_points
):
    rng = Random(4)

    def sample_points(count: int, stddev: float) -> list[tuple]:
        unique_points = {
            tuple(float(round(rng.gauss(0, stddev))) for _ in range(dimensions))
            for _ in range(count)
        }
        return list(enumerate(unique_points))

    queries = sample_points(300, 60 / dimensions)
    candidates = sample_points(1_500, 20 / dimensions)
    expected = []
    for query_id, query_point in queries:
        distances = [
            (
                sum(
                    (a - b) ** 2
                    for a, b in zip(query_point, candidate_point, strict=True)
                ),
                key,
            )
            for key, candidate_point in candidates
        ]
        kth_distance = sorted(distances)[k - 1][0]
        expected += [
            (query_id, key, distance)
            for distance, key in distances
            if distance <= kth_distance
        ]
    input_dfs = (
        create_df(spark, rows, "id bigint, point array<double>")
        for rows in (queries, candidates)
    )
    assert (
        sorted(collect_tuples(find_nearest_neighbors(*input_dfs, k, region_points)))
        == expected
    )


def test_nearest_neighbors_limits_intermediate_candidates_across_regions(
    spark, monkeypatch
):
    coordinates_sql = ", ".join(f"xxhash64(id, {axis}) / 1e18" for axis in range(6))
    points_df = spark.range(0, 8_000, 1, 2).selectExpr(
        "id", f"array({coordinates_sql}) AS point"
    )
    intermediate_dfs = []
    cogroup_cls = type(points_df.groupBy("id").cogroup(points_df.groupBy("id")))
    original_apply = cogroup_cls.applyInArrow
    monkeypatch.setattr(
        cogroup_cls,
        "applyInArrow",
        lambda *args: intermediate_dfs.append(original_apply(*args))
        or intermediate_dfs[-1],
    )
    assert (
        find_nearest_neighbors(points_df, points_df, 6, region_points=1_024).count()
        == 6 * 8_000
    )
    assert intermediate_dfs[-1].count() < 2 * 6 * 8_000
