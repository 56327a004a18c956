"""Exact k-nearest-neighbor search for low-dimensional points.

A k-d tree built on a sample partitions the space into balanced regions. The ``k``-th nearest candidate in a query's own
region bounds its search radius, so the query is routed only to regions within that radius. Each task searches its
region with a local k-d tree. The sample affects only the partitioning, never the result.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from beatbook.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

POINTS_PER_REGION = 16_384

_SAMPLES_PER_REGION = 64
_REGIONS_PER_TASK = 8
_MAX_SAMPLES = 1_000_000
_LEAF_SIZE = 32
_QUERY_BATCH_SIZE = 512


def find_nearest_neighbors(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    region_points: int = POINTS_PER_REGION,
) -> DataFrame:
    """Return the ``k`` nearest ``candidate`` rows for each ``query``, including ties, with their squared ``distance``.

    Both inputs need a bigint ``id`` and a ``point`` array of finite doubles, and should be cheap to scan. Identical
    points cannot be split across regions, so deduplicate them first.
    """
    candidate_sample = _sample_points(candidates_df, k, region_points)
    if not len(candidate_sample):
        return queries_df.limit(0).selectExpr(
            "id AS query", "id AS candidate", "0D AS distance"
        )
    combined_sample = np.vstack(
        [
            sample
            for sample in (
                candidate_sample,
                _sample_points(queries_df, k, region_points),
            )
            if len(sample)
        ]
    )
    trees = _Tree.of(combined_sample, _SAMPLES_PER_REGION, fills_space=True), _Tree.of(
        candidate_sample, _LEAF_SIZE
    )
    sc = queries_df.sparkSession.sparkContext
    num_regions = int((trees[0].below == 0).sum())
    region_tree_bc, sample_tree_bc = (sc.broadcast(tuple(tree)) for tree in trees)
    # Set the partition count explicitly: the search is CPU-heavy, and AQE would coalesce partitions by byte size.
    num_partitions = max(
        min(num_regions, sc.defaultParallelism), num_regions // _REGIONS_PER_TASK
    )

    def assign_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            regions = _Tree(*region_tree_bc.value).leaf_of(
                _points_to_numpy(batch["point"])
            )
            yield pa.record_batch([*batch.columns, regions], ["id", "point", "region"])

    def group_by_region(df: DataFrame) -> GroupedData:
        return df.repartition(num_partitions, "region").groupBy("region")

    def group_by_containing_region(df: DataFrame) -> GroupedData:
        return group_by_region(
            df.select("id", "point").mapInArrow(assign_regions, region_schema)
        )

    def route_queries(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        query_idx = np.zeros(0, np.int64)
        regions = np.zeros(0, np.int64)
        radius_sq = np.full(queries.num_rows, np.inf)
        if queries.num_rows:
            points = _points_to_numpy(queries["point"].combine_chunks())
            tree = (
                _build_tree(candidates)
                if candidates.num_rows >= k
                else _Tree(*sample_tree_bc.value)
            )
            radius_sq = tree.search(points, radius_sq, k)[-1]
            query_idx, regions = _Tree(*region_tree_bc.value).within(points, radius_sq)
        columns = [
            queries["id"].take(query_idx),
            queries["point"].take(query_idx),
            regions,
            radius_sq[query_idx],
        ]
        return pa.table(columns, ["id", "point", "region", "reach"])

    def search_region(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        query_idx = np.zeros(0, np.int64)
        candidate_idx = np.zeros(0, np.int64)
        distances = np.zeros(0)
        if queries.num_rows and candidates.num_rows:
            points = _points_to_numpy(queries["point"].combine_chunks())
            query_idx, candidate_idx, distances, _ = _build_tree(candidates).search(
                points, queries["reach"].to_numpy(), k
            )
        columns = [
            queries["id"].take(query_idx),
            candidates["id"].take(candidate_idx),
            distances,
        ]
        return pa.table(columns, ["query", "candidate", "distance"])

    region_schema = "id bigint, point array<double>, region bigint"
    routed_df = (
        group_by_containing_region(queries_df)
        .cogroup(group_by_containing_region(candidates_df))
        .applyInArrow(route_queries, f"{region_schema}, reach double")
    )
    cogrouped = group_by_region(routed_df).cogroup(
        group_by_containing_region(candidates_df)
    )
    neighbors_df = cogrouped.applyInArrow(
        search_region, "query bigint, candidate bigint, distance double"
    )
    rank = F.rank().over(Window.partitionBy("query").orderBy("distance"))
    return neighbors_df.withColumn("rank", rank).where(F.col("rank") <= k).drop("rank")


def _sample_points(points_df: DataFrame, k: int, region_points: int) -> np.ndarray:
    sample_size = min(
        max(math.ceil(points_df.count() * _SAMPLES_PER_REGION / region_points), k),
        _MAX_SAMPLES,
    )
    return _points_to_numpy(
        points_df.orderBy(F.xxhash64("id"))
        .select("point")
        .limit(sample_size)
        .toArrow()["point"]
        .combine_chunks()
    )


def _points_to_numpy(points: pa.ListArray) -> np.ndarray:
    return points.flatten().to_numpy().reshape(len(points), -1 if len(points) else 0)


def _build_tree(candidates: pa.Table) -> "_Tree":
    return _Tree.of(_points_to_numpy(candidates["point"].combine_chunks()), _LEAF_SIZE)


class _Tree(NamedTuple):
    """An array-backed k-d tree that supports vectorized, level-by-level traversal.

    ``points`` has one row per axis, in leaf order, and ``places`` holds each point's index in the input. A node covers
    the points from ``start`` to ``stop`` and has the bounding box from ``low`` to ``high``. Its children are at indices
    ``below`` and ``below + 1``; ``below`` is 0 for a leaf.
    """

    points: np.ndarray
    places: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    low: np.ndarray
    high: np.ndarray
    axis: np.ndarray
    cut: np.ndarray
    below: np.ndarray

    @classmethod
    def of(
        cls, points: np.ndarray, leaf_size: int, *, fills_space: bool = False
    ) -> "_Tree":
        """Build a tree with tight bounding boxes, or with boxes that extend to the split planes if ``fills_space``."""
        indices = np.arange(len(points))
        unbounded = np.full(points.shape[1], np.inf)
        cells = [(0, len(points), -unbounded, unbounded)]
        nodes = []
        while len(nodes) < len(cells):
            start, stop, low, high = cells[len(nodes)]
            node_points = points[indices[start:stop]]
            mins = node_points.min(axis=0)
            maxes = node_points.max(axis=0)
            bbox = (low, high) if fills_space else (mins, maxes)
            if len(node_points) <= leaf_size or not (mins < maxes).any():
                nodes.append((start, stop, *bbox, 0, 0.0, 0))
                continue
            axis = np.where(mins < maxes, (node_points - mins).var(axis=0), -1).argmax()
            order = node_points[:, axis].argsort()
            values, indices[start:stop] = (
                node_points[order, axis],
                indices[start:stop][order],
            )
            split_candidates = np.flatnonzero(values[1:] > values[:-1]) + 1
            split_idx = split_candidates[
                np.abs(2 * split_candidates - len(node_points)).argmin()
            ]
            # Splitting midway between two values keeps the plane outside most search radii on integer-valued axes.
            split_value = max(
                values[split_idx - 1] / 2 + values[split_idx] / 2,
                np.nextafter(values[split_idx - 1], np.inf),
            )
            nodes.append((start, stop, *bbox, axis, split_value, len(cells)))
            axis_mask = np.arange(len(low)) == axis
            cells.append(
                (start, start + split_idx, low, np.where(axis_mask, split_value, high))
            )
            cells.append(
                (start + split_idx, stop, np.where(axis_mask, split_value, low), high)
            )
        return cls(
            points[indices].T.copy(),
            indices,
            *(np.array(field).T.copy() for field in zip(*nodes, strict=True)),
        )

    def leaf_of(self, queries: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that each query reaches by following the splits."""
        nodes = np.zeros(len(queries), np.int64)
        while len(query_idx := np.flatnonzero(self.below[nodes])):
            parents = nodes[query_idx]
            nodes[query_idx] = self.below[parents] + (
                queries[query_idx, self.axis[parents]] >= self.cut[parents]
            )
        return nodes

    def within(
        self, queries: np.ndarray, radius_sq: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the query and leaf indices where the leaf's bounding box is within the query's squared radius."""
        query_idx, nodes, matches = (
            np.arange(len(queries)),
            np.zeros(len(queries), np.int64),
            [],
        )
        while len(query_idx):
            axes = zip(queries[query_idx].T, self.low, self.high, strict=True)
            in_radius = (
                sum(
                    (coords - coords.clip(low[nodes], high[nodes])) ** 2
                    for coords, low, high in axes
                )
                <= radius_sq[query_idx]
            )
            left_child = self.below[nodes]
            leaf_mask = in_radius & (left_child == 0)
            descend_mask = in_radius & (left_child > 0)
            matches.append((query_idx[leaf_mask], nodes[leaf_mask]))
            query_idx, nodes = np.tile(query_idx[descend_mask], 2), np.concatenate(
                [left_child[descend_mask], left_child[descend_mask] + 1]
            )
        return tuple(map(np.concatenate, zip(*matches, strict=True)))

    def search(
        self, queries: np.ndarray, radius_sq: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Find each query's ``k`` nearest points within ``radius_sq``, including ties.

        Returns the query indices, point indices, squared distances and updated squared radii.
        """
        results = []
        for offset in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(offset, offset + _QUERY_BATCH_SIZE)
            query_idx, *rest = self._nearest(
                queries[batch],
                self._first_reach(queries[batch], radius_sq[batch], k),
                k,
            )
            results.append((query_idx + offset, *rest))
        return tuple(map(np.concatenate, zip(*results, strict=True)))

    def _first_reach(
        self, queries: np.ndarray, radius_sq: np.ndarray, k: int
    ) -> np.ndarray:
        """Bound each query's squared radius using the points around its leaf, so the full search visits few leaves."""
        window_size = min(max(_LEAF_SIZE, k), len(self.places))
        if window_size < k:
            return radius_sq
        leaves = self.leaf_of(queries)
        window_start = (
            (self.start[leaves] + self.stop[leaves] - window_size) // 2
        ).clip(0, len(self.places) - window_size)
        distances = self._distances(
            queries,
            np.arange(len(queries))[:, None],
            window_start[:, None] + np.arange(window_size),
        )
        return np.minimum(radius_sq, np.partition(distances, k - 1)[:, k - 1])

    def _nearest(
        self, queries: np.ndarray, radius_sq: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        query_idx, leaves = self.within(queries, radius_sq)
        leaf_sizes = self.stop[leaves] - self.start[leaves]
        query_idx = query_idx.repeat(leaf_sizes)
        point_idx = np.arange(len(query_idx)) + (
            self.stop[leaves] - leaf_sizes.cumsum()
        ).repeat(leaf_sizes)
        distances = self._distances(queries, query_idx, point_idx)
        matches = np.flatnonzero(distances <= radius_sq[query_idx])
        matches = matches[np.lexsort((distances[matches], query_idx[matches]))]
        counts = np.bincount(query_idx[matches], minlength=len(queries))
        radius_sq = radius_sq.copy()
        radius_sq[counts >= k] = distances[
            matches[(counts.cumsum() - counts + k - 1)[counts >= k]]
        ]
        top_k = matches[distances[matches] <= radius_sq[query_idx[matches]]]
        return (
            query_idx[top_k],
            self.places[point_idx[top_k]],
            distances[top_k],
            radius_sq,
        )

    def _distances(
        self, queries: np.ndarray, query_idx: np.ndarray, point_idx: np.ndarray
    ) -> np.ndarray:
        return sum(
            (query_coords[query_idx] - point_coords[point_idx]) ** 2
            for query_coords, point_coords in zip(queries.T, self.points, strict=True)
        )
