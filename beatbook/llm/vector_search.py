"""Exact top-k inner product search using a vector-approximation file (VA-file).

See Weber, Schek and Blott, "A quantitative analysis and performance study for similarity-search methods in
high-dimensional spaces", 1998. Each component is quantized to a cell. The cells bound a vector's score, and therefore
its distance (the negated score). A scan of the cells prunes every vector that k others are guaranteed to outscore. The
rest are scored exactly, in descending order of upper bound, until no remaining candidate can reach the k-th result.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatbook.llm.arrays import (
    iter_bounded_slices,
    flatten_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    expand_ranges,
)
from beatbook.llm.steps import PACKED_WRITE_OPTIONS, stored

CELL_BITS = 6
# Each task compares a block of queries with a shard of pages; all three sizes are measured in vector components.
PAGE_COMPONENTS = 2**18
SHARD_COMPONENTS = 2**22
BLOCK_COMPONENTS = 2**21

_PAGE_SCHEMA = "rows int, width int, ids binary, copy_ranks binary, marks binary, cells binary, vectors binary"
_BOUNDS_PER_BATCH = 2**19
_NO_SCORE = -np.iinfo(np.int64).max


def build_index(
    vectors_df: DataFrame,
    *,
    key: str = "vec_id",
    vector: str = "vector",
    cell_bits: int = CELL_BITS,
    page_components: int = PAGE_COMPONENTS,
) -> DataFrame:
    """Build a VA-file index of integer vectors and materialize it as a table of pages, without a shuffle.

    Each page holds its own ``marks`` (quantile boundaries that split each dimension into ``2 ** cell_bits`` cells), the
    ``cells`` of its rows, and their exact ``vectors`` in the smallest integer type that fits. Rows with a null key,
    vector or component are dropped.
    """
    if not 1 <= cell_bits <= 8:
        raise ValueError("cell_bits must be from 1 to 8")

    def build_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            width = max(1, batch["vector"].value_lengths().to_numpy().max(initial=0))
            for rows in iter_bounded_slices(
                np.full(batch.num_rows, width), page_components
            ):
                yield _build_page(
                    batch["id"][rows].to_numpy(),
                    _to_padded_matrix(batch["vector"][rows]),
                    2**cell_bits,
                )

    pages_df = _select_valid_vectors(vectors_df, key, vector).mapInArrow(
        build_pages, _PAGE_SCHEMA
    )
    return stored(
        pages_df.withColumn("page", F.monotonically_increasing_id()),
        "approximations",
        PACKED_WRITE_OPTIONS,
    )


def search(
    index_df: DataFrame,
    queries_df: DataFrame,
    k: int = 10,
    *,
    key: str = "vec_id",
    vector: str = "vector",
    skip_own: bool = True,
    shard_components: int = SHARD_COMPONENTS,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Ties are broken by ascending ``vec_id``. If there are fewer than ``k`` candidates, all are returned. ``skip_own``
    excludes rows with the query's own key. Duplicate index rows are separate candidates; queries are deduplicated by
    key, keeping the greatest vector. Queries with a null key, vector or component produce no rows, and the result is
    empty if either input is. Shorter vectors are zero-padded, other columns are ignored, and a score that overflows
    64 bits raises an error.
    """
    spark = index_df.sparkSession
    queries_df = stored(
        _select_valid_vectors(queries_df, key, vector)
        .groupBy("id")
        .agg(F.max("vector").alias("vector")),
        "queries",
    )
    num_blocks = _compute_partition_count(
        queries_df, F.size("vector") + k, block_components
    )
    num_shards = _compute_partition_count(
        index_df, F.col("rows") * F.col("width"), shard_components
    )
    num_shards = max(
        num_shards, math.ceil(spark.sparkContext.defaultParallelism / num_blocks)
    )

    def search_shard(query_block: pa.Table, pages: pa.Table) -> pa.Table:
        results = TopKResults(
            query_block["id"].to_numpy(),
            _to_padded_matrix(query_block["vector"].combine_chunks()),
            k,
            skip_own,
        )
        for row in range(pages.num_rows):
            results.scan(pages.slice(row, 1).to_pylist()[0])
        return results.table()

    query_blocks_df = queries_df.withColumn(
        "block", _hash_partition_id("id", num_blocks)
    ).withColumn("shard", _explode_partition_ids(num_shards))
    pages_df = index_df.withColumn(
        "shard", _hash_partition_id("page", num_shards)
    ).withColumn("block", _explode_partition_ids(num_blocks))
    cogrouped = query_blocks_df.groupBy("block", "shard").cogroup(
        pages_df.groupBy("block", "shard")
    )
    matches_df = cogrouped.applyInArrow(
        search_shard, "query_id bigint, vec_id bigint, score bigint"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


class TopKResults:
    """Running top ``k`` results for each query in a block. ``read`` counts the candidates that were scored exactly."""

    def __init__(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, skip_own: bool
    ):
        self._query_ids = query_ids
        self._queries = queries
        self._k = k
        self._skip_own = skip_own
        self._scores = np.full((len(query_ids), k), _NO_SCORE)
        self._ids = np.zeros((len(query_ids), k), np.int64)
        self.read = 0

    def scan(self, page: dict) -> None:
        """Compute score bounds from a page's cells, then exactly score the vectors that could enter the top ``k``."""
        num_rows, width = page["rows"], page["width"]
        shared_dims = min(width, self._queries.shape[1])
        dtype = f"<i{len(page['vectors']) // (num_rows * width)}"
        # Duplicate vectors tie, so only their k smallest keys can be results, plus one if a query skips its own key.
        eligible = np.frombuffer(page["copy_ranks"], np.int32) <= self._k
        ids = np.frombuffer(page["ids"], np.int64)[eligible]
        vectors = np.frombuffer(page["vectors"], dtype).reshape(num_rows, width)[
            eligible, :shared_dims
        ]
        cells = np.frombuffer(page["cells"], np.uint8).reshape(num_rows, width)[
            eligible, :shared_dims
        ]
        cell_edges = (
            np.frombuffer(page["marks"], dtype).reshape(-1, width).astype(float)
        )
        low = cell_edges[:-1][cells, np.arange(shared_dims)]
        high = cell_edges[1:][cells, np.arange(shared_dims)]
        # Widen each cell slightly to allow for rounding error in the sums below, which are exact only up to 2 ** 53.
        centers = (low + high) / 2
        radii = (high - low) / 2 + np.maximum(-low, high) * 1e-9

        for batch in iter_bounded_slices(
            np.full(len(self._queries), len(ids) + self._k * width), _BOUNDS_PER_BATCH
        ):
            queries = self._queries[batch, :shared_dims].astype(float)
            estimates = queries @ centers.T
            errors = np.abs(queries) @ radii.T
            if self._skip_own:
                estimates[self._query_ids[batch, None] == ids] = -np.inf
            self._refine(
                batch, self._candidates(batch, estimates, errors), ids, vectors
            )

    def table(self) -> pa.Table:
        """Return the results as an Arrow table with one row per match."""
        query_idx, rank_idx = np.nonzero(self._scores != _NO_SCORE)
        matches = {
            "vec_id": self._ids[query_idx, rank_idx],
            "score": self._scores[query_idx, rank_idx],
        }
        return pa.table({"query_id": self._query_ids[query_idx], **matches})

    def _candidates(
        self, batch: slice, estimates: np.ndarray, errors: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the unpruned rows sorted by query and descending upper bound, their bounds, and per-query offsets."""
        thresholds = self._scores[batch, -1]
        if (thresholds == _NO_SCORE).any() and estimates.shape[1] >= self._k:
            thresholds = np.maximum(
                thresholds,
                np.partition(estimates - errors, -self._k, axis=1)[:, -self._k],
            )
        bounds = estimates + errors
        query_idx, row_idx = np.divmod(
            np.flatnonzero(bounds >= thresholds[:, None].astype(float)), bounds.shape[1]
        )
        bounds = bounds[query_idx, row_idx]
        order = np.lexsort((-bounds, query_idx))
        return (
            row_idx[order],
            bounds[order],
            lengths_to_offsets(np.bincount(query_idx, minlength=len(thresholds))),
        )

    def _refine(
        self,
        batch: slice,
        candidates: tuple[np.ndarray, ...],
        ids: np.ndarray,
        vectors: np.ndarray,
    ) -> None:
        """Score each query's candidates exactly, ``k`` at a time, until the next one cannot enter its top ``k``."""
        ranked, bounds, offsets = candidates
        active = np.arange(len(offsets) - 1)
        for start in range(0, len(ids), self._k):
            active = active[offsets[active] + start < offsets[active + 1]]
            active = active[
                bounds[offsets[active] + start]
                >= self._scores[batch.start + active, -1]
            ]
            if not len(active):
                return
            positions = offsets[active, None] + np.arange(start, start + self._k)
            ends = offsets[active + 1, None]
            query_idx = batch.start + active
            row_idx = ranked[np.minimum(positions, ends - 1)]
            valid = positions < ends
            scores = _inner_products(
                self._queries[query_idx, : vectors.shape[1]],
                vectors[row_idx].astype(np.int64),
            )
            self.read += np.count_nonzero(valid)

            scores = np.hstack(
                [self._scores[query_idx], np.where(valid, scores, _NO_SCORE)]
            )
            merged_ids = np.hstack([self._ids[query_idx], ids[row_idx]])
            top_k_idx = np.lexsort((merged_ids, -scores), axis=1)[:, : self._k]
            self._scores[query_idx] = np.take_along_axis(scores, top_k_idx, axis=1)
            self._ids[query_idx] = np.take_along_axis(merged_ids, top_k_idx, axis=1)


def _inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    if (np.abs(candidates @ queries[:, :, None].astype(float)) >= 2.0**63).any():
        raise OverflowError("an inner product does not fit in 64 bits")
    return np.einsum("qcd,qd->qc", candidates, queries)


def _select_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    df = df.select(
        F.col(key).cast("bigint").alias("id"),
        F.col(vector).cast("array<bigint>").alias("vector"),
    )
    return df.dropna().where(
        F.forall("vector", lambda component: component.isNotNull())
    )


def _compute_partition_count(df: DataFrame, row_size: Column, target_size: int) -> int:
    return max(1, math.ceil((df.agg(F.sum(row_size)).first()[0] or 0) / target_size))


def _hash_partition_id(column: str, num_partitions: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def _to_padded_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert vectors to the rows of a matrix, zero-padded to a common width of at least 1."""
    components, offsets = flatten_list_array(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(vectors), lengths.max(initial=1)), np.int64)
    matrix[
        offsets_to_segment_ids(offsets), expand_ranges(np.zeros_like(lengths), lengths)
    ] = components
    return matrix


def _downcast_integers(vectors: np.ndarray) -> np.ndarray:
    """Cast to the smallest signed integer type that fits all values."""
    return vectors.astype(np.min_scalar_type(min(vectors.min(), ~vectors.max())))


def _rank_duplicates(ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return each row's 0-based dense rank by key among the rows with an identical vector."""
    groups = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
    )[1] * len(ids)
    pairs, pair_idx = np.unique(
        groups + np.unique(ids, return_inverse=True)[1], return_inverse=True
    )
    return (pair_idx - pairs.searchsorted(groups)).astype(np.int32)


def _build_page(ids: np.ndarray, vectors: np.ndarray, num_cells: int) -> pa.RecordBatch:
    vectors, (num_rows, width) = _downcast_integers(vectors), vectors.shape
    cell_edges = np.sort(vectors, axis=0)[
        np.arange(num_cells + 1) * (num_rows - 1) // num_cells
    ]
    cells = np.stack(
        [cell_edges[1:-1, dim].searchsorted(vectors[:, dim]) for dim in range(width)],
        axis=1,
    )
    binary_columns = {
        "ids": ids,
        "copy_ranks": _rank_duplicates(ids, vectors),
        "marks": cell_edges,
        "cells": cells.astype(np.uint8),
        "vectors": vectors,
    }
    shape_columns = {
        "rows": pa.array([num_rows], pa.int32()),
        "width": pa.array([width], pa.int32()),
    }
    return pa.record_batch(
        shape_columns
        | {name: [values.tobytes()] for name, values in binary_columns.items()}
    )
