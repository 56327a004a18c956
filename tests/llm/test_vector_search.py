from operator import mul

import numpy as np
import pytest

from beatbook.llm.vector_search import TopKResults, build_index, search
from tests.compare import collect_dicts, collect_tuples

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_knn(rows: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scored = [
            (-sum(map(mul, query, vector)), key)
            for key, vector in rows
            if key != query_id
        ]
        results += [
            (query_id, rank, key, -score)
            for rank, (score, key) in enumerate(sorted(scored)[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize(("spread", "cell_bits"), [(2, 1), (1_000, 4), (2**29, 8)])
def test_search_matches_brute_force_across_pages_and_blocks(spark, spread, cell_bits):
    vectors = np.random.default_rng(0).integers(-spread, spread, (600, 8))
    vectors[::3] = vectors[0]
    rows = [(300 - i, vector) for i, vector in enumerate(vectors.tolist())]
    vectors_df = spark.createDataFrame(rows, VECTORS_SCHEMA).selectExpr(
        "*", "1 AS score", "2 AS id", "3 AS block"
    )
    index_df = build_index(vectors_df, cell_bits=cell_bits, page_components=400)
    actual_df = search(
        index_df,
        vectors_df.where("vec_id % 10 = 0"),
        7,
        shard_components=2_000,
        block_components=300,
    )
    assert sorted(collect_tuples(actual_df)) == brute_force_knn(rows, rows[::10], 7)


def test_search_handles_edge_case_vectors_and_empty_inputs(spark):
    valid_rows = [
        (1, [3, -4]),
        (2, []),
        (3, [0, 0]),
        (4, [5]),
        (5, [-1, 2, 7]),
        (6, [3, -4]),
    ]
    vectors_df = spark.createDataFrame(
        [*valid_rows, valid_rows[0], (7, None), (8, [1, None]), (None, [9, 9])],
        VECTORS_SCHEMA,
    )
    index_df = build_index(vectors_df)
    assert sorted(collect_tuples(search(index_df, vectors_df))) == brute_force_knn(
        [*valid_rows, valid_rows[0]], valid_rows, 10
    )
    assert (
        collect_tuples(search(index_df, vectors_df.limit(0)))
        == collect_tuples(search(build_index(vectors_df.limit(0)), vectors_df))
        == []
    )


def test_score_bounds_prune_most_exact_reads(spark):
    vectors = (np.random.default_rng(1).normal(size=(4_000, 32)) * 100).astype(np.int64)
    (page,) = collect_dicts(
        build_index(
            spark.createDataFrame(
                list(enumerate(vectors.tolist())), VECTORS_SCHEMA
            ).coalesce(1)
        )
    )
    results = TopKResults(np.arange(20), vectors[:20], 10, skip_own=True)
    results.scan(page)
    assert results.read < 0.05 * 20 * len(vectors)


def test_search_handles_duplicate_keys_and_integer_boundary_values(spark):
    boundary_vectors = [
        [127, -128],
        [128, 0],
        [-129, 5],
        [2**15, -1],
        [-(2**31), 2**31 - 1],
        [2**31, 1],
    ]
    rows = [(key // 4, [3, 4]) for key in range(80)] + list(
        enumerate(boundary_vectors, 20)
    )
    queries = [(0, [3, 4]), (2, [-1, 9]), (20, [1, 0]), (99, [0, 0])]
    vectors_df = spark.createDataFrame(rows, VECTORS_SCHEMA).coalesce(1)
    queries_df = spark.createDataFrame(queries, VECTORS_SCHEMA)
    for page_components in (2, 1_000):
        actual_df = search(
            build_index(vectors_df, page_components=page_components), queries_df, 3
        )
        assert sorted(collect_tuples(actual_df)) == brute_force_knn(rows, queries, 3)
