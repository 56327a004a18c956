"""Connected components by randomized contraction.

See Boegeholz, Brand and Todor, "In-database connected component analysis", 2020.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook.operators.skew import salted_join
from beatbook.sources.scratch import materialize

# At or below this many edges (4 MB), finishing in a single task is faster than further shuffles.
LOCAL_EDGE_THRESHOLD = 250_000


def with_components(
    nodes_df: DataFrame,
    edges_df: DataFrame,
    local_edge_threshold: int = LOCAL_EDGE_THRESHOLD,
) -> DataFrame:
    """Add the ``group_id`` (minimum node ID), ``group_size`` and ``group_weight`` of each node's component.

    ``nodes_df`` has the bigint columns ``node`` and ``weight``; ``edges_df`` has the endpoints ``a`` and ``b``. An
    isolated node forms its own component.
    """
    labeled_df = nodes_df.join(
        compute_component_labels(edges_df, local_edge_threshold), "node", "left"
    )
    connected_df = materialize(labeled_df.where("label IS NOT NULL"), "linked")
    totals_df = connected_df.groupBy("label").agg(
        F.min("node").alias("group_id"),
        F.count("*").alias("group_size"),
        F.sum("weight").alias("group_weight"),
    )
    isolated_df = nodes_df.join(connected_df, "node", "left_anti")
    isolated_df = isolated_df.selectExpr(
        "*", "node AS group_id", "1L AS group_size", "weight AS group_weight"
    )
    return isolated_df.unionByName(
        salted_join(connected_df, totals_df, ["label"]).drop("label")
    )


def compute_component_labels(
    edges_df: DataFrame, local_edge_threshold: int = LOCAL_EDGE_THRESHOLD
) -> DataFrame:
    """Return each non-isolated ``node`` with a ``label`` that uniquely identifies its component.

    Each iteration merges every node into the member of its neighborhood with the lowest hash. This removes a constant
    fraction of the nodes for any topology, so even a chain takes O(log n) iterations, each on a smaller table.
    """
    contractions = []
    for iteration in count():
        edges_df = (
            edges_df.where("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        edges_df = materialize(edges_df, "edges")
        if edges_df.count() <= local_edge_threshold:
            break
        contractions.append(
            materialize(_find_min_hash_neighbors(edges_df, iteration), "merges")
        )
        edges_df = _relabel_nodes(
            materialize(_relabel_nodes(edges_df, "a", contractions[-1]), "edges"),
            "b",
            contractions[-1],
        )

    labels_df = _label_small_graph(edges_df)
    for contraction_df in reversed(contractions):
        labels_df = _relabel_nodes(
            contraction_df, "label", materialize(labels_df, "labels")
        )
    return labels_df


def _find_min_hash_neighbors(edges_df: DataFrame, seed: int) -> DataFrame:
    min_endpoint_expr = f"if(xxhash64(a, {seed}) <= xxhash64(b, {seed}), a, b)"
    candidates_df = edges_df.selectExpr(
        "explode(array(a, b)) AS node", f"{min_endpoint_expr} AS offer"
    )
    return candidates_df.groupBy("node").agg(
        F.expr(f"min_by(offer, xxhash64(offer, {seed})) AS label")
    )


def _relabel_nodes(df: DataFrame, column: str, labels_df: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its label, leaving unlabeled nodes unchanged."""
    mapping_df = labels_df.selectExpr(f"node AS {column}", "label AS _renamed")
    joined_df = salted_join(df, mapping_df, [column], "left")
    return joined_df.withColumn(column, F.coalesce("_renamed", column)).drop("_renamed")


def _label_small_graph(edges_df: DataFrame) -> DataFrame:
    """Label components with union-find in a single task. The caller must check that the graph is small."""

    def label_partition(batches):
        edge_arrays = [
            np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()])
            for batch in batches
        ]
        if not edge_arrays:
            return
        nodes, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
        endpoints = endpoints.reshape(2, -1)
        root = np.arange(len(nodes))
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while (root[root] != root).any():
                root = root[root]
            endpoints = root[endpoints]
        yield pa.record_batch({"node": nodes, "label": nodes[root]})

    return edges_df.coalesce(1).mapInArrow(label_partition, "node bigint, label bigint")
