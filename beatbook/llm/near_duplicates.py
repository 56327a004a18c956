"""Group near-duplicate documents using a multi-index Hamming join of MinHash signatures.

1. Documents with identical shingle sets are collapsed into a single node.
2. Nodes that share a signature key form a bucket, and buckets that share a node form a cluster. Edges never cross
   clusters, so texts are fetched only for cluster members.
3. Each cluster is partitioned into tiles of bounded size, almost always just one. A task verifies a tile's candidate
   pairs against their full shingle sets and emits a spanning forest rather than all pairs. The cluster's most central
   node (its hub) is replicated to every tile, which connects a very large group of near-duplicates with linear work.
4. If a bucket still spans several components, tiles are paired to compare only those nodes. A candidate pair is
   therefore skipped only if it is already connected, and the result is independent of the tile size.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatbook.llm.arrays import to_list_array
from beatbook.llm.batches import make_temp_column_name, with_text_columns
from beatbook.llm.signatures import (
    SimilarityJoiner,
    MinHashScheme,
    compute_shingle_sets,
)
from beatbook.llm.steps import broadcast_if_small, get_shuffle_partitions, stored
from beatbook.operators.components import compute_component_labels
from beatbook.operators.skew import salted_join

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.75
TILE_SHINGLES = 500_000

# Fixed per-node overhead, in shingles, which limits the number of short texts in a tile.
_NODE_WEIGHT = 250


def find_near_duplicate_groups(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", **options
) -> DataFrame:
    """Return the ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag of each row.

    Two documents share an edge if the Jaccard similarity of their sets of ``shingle_words``-word shingles is at least
    ``threshold``. ``component_id`` is the smallest key in the connected component, and the row with that key is kept.
    The other options are the signature ``scheme`` and ``tile_shingles``.

    Texts are never truncated; null texts and those without words match nothing. Each row is a separate document, even
    if its key is duplicated. Rows with null keys are matched too, but a null key never identifies a group, and such a
    row is kept only if its group has no other key. Other columns are ignored, and an empty input gives an empty result.
    """
    components = _assign_components(docs, key, text, **options)
    is_kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return components.select(
        "doc_id", "n_shingles", "component_id", is_kept.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", **options
) -> DataFrame:
    """Return the row with the smallest key, unchanged, from each group of :func:`find_near_duplicate_groups`.

    Ties are broken by the lowest text hash. Rows with the same key and text are deduplicated to one.
    """
    # Rows are identified by key and text hash, so only the IDs with rows to drop need to be stored.
    is_kept = F.col("leader").isNull() | (F.col("leader") == F.col("origin"))
    decisions = (
        _assign_components(docs, key, text, **options)
        .groupBy("origin", is_kept.alias("stays"))
        .count()
    )
    decisions = stored(decisions.where("NOT stays OR count > 1"), "fates")

    id_col = make_temp_column_name()
    docs = docs.withColumn(id_col, _stable_row_id(key, text))
    duplicates = decisions.withColumnRenamed("origin", id_col)
    deduped = docs.join(
        broadcast_if_small(duplicates.select(id_col)), id_col, "left_anti"
    )
    repeated_ids = duplicates.where("stays").select(id_col)
    if not repeated_ids.isEmpty():
        deduped = deduped.union(
            docs.join(
                broadcast_if_small(repeated_ids), id_col, "left_semi"
            ).dropDuplicates([id_col])
        )
    return deduped.drop(id_col)


def explode_signature_keys(nodes: DataFrame, scheme: MinHashScheme) -> DataFrame:
    """Explode ``signature`` into one bucket ``key`` per chunk and mask; a mask sets which symbols may differ."""
    other_cols = nodes.drop("signature").columns
    chunks = nodes.select(
        *other_cols, F.posexplode("signature").alias("place", "chunk")
    )
    masks = [F.lit(mask).cast("bigint") for mask in scheme.masks()]
    keys = [
        F.xxhash64("place", mask, F.col("chunk").bitwiseAND(mask)) for mask in masks
    ]
    return chunks.select(*other_cols, F.explode(F.array(*keys)).alias("key"))


def _stable_row_id(key: str, text: str) -> Column:
    """Build a row ID that is stable across scans and sorts by key, nulls last."""
    return F.struct(
        F.col(key).isNull().alias("keyless"),
        F.col(key).cast("bigint").alias("doc_id"),
        F.xxhash64(F.col(text).cast("string")).alias("text_hash"),
    )


def _assign_components(
    docs: DataFrame,
    key: str,
    text: str,
    *,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
    scheme: MinHashScheme = MinHashScheme(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return each row's ``origin``, ``doc_id``, ``n_shingles``, ``component_id`` and ``leader`` (null if unmatched)."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    texts = docs.select(
        _stable_row_id(key, text).alias("origin"),
        F.col(text).cast("string").alias("text"),
    )
    signatures = stored(_compute_signatures(texts, scheme, shingle_words), "signatures")
    nodes = signatures.where("n_shingles > 0").groupBy(
        "set_high", "set_low", "signature", "n_shingles"
    )
    nodes = nodes.agg(
        F.min("origin").alias("origin"),
        F.min("row").alias("node"),
        F.count("*").alias("copies"),
    )
    nodes = stored(nodes, "nodes")

    labels = _label_components(
        nodes,
        texts,
        scheme,
        SimilarityJoiner(scheme, shingle_words, threshold),
        tile_shingles,
    )
    matched = nodes.join(labels, "node", "left").where(
        "label IS NOT NULL OR copies > 1"
    )
    matched = stored(
        matched.selectExpr(
            "set_high", "set_low", "origin", "coalesce(label, node) AS label"
        ),
        "linked",
    )
    leaders = matched.groupBy("label").agg(F.min("origin").alias("leader"))
    leader_by_set = _join_lookup(matched, leaders, ["label"]).select(
        "set_high", "set_low", "leader"
    )
    return _join_lookup(
        signatures.drop("signature"), leader_by_set, ["set_high", "set_low"], "left"
    ).select(
        "origin",
        "origin.doc_id",
        "n_shingles",
        "leader",
        F.coalesce("leader", "origin").doc_id.alias("component_id"),
    )


def _compute_signatures(
    texts: DataFrame, scheme: MinHashScheme, shingle_words: int
) -> DataFrame:
    """Replace ``text`` with the size, 128-bit hash and signature of its shingle set, and add a unique ``row`` ID."""

    def sketch_batch(batch: pa.LargeStringArray) -> dict:
        shingles, offsets = compute_shingle_sets(batch, shingle_words)
        digests = b"".join(
            xxhash.xxh3_128_digest(shingles[start:stop])
            for start, stop in pairwise(offsets.tolist())
        )
        high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
        signatures = to_list_array(
            scheme.sign(shingles, offsets).ravel(),
            np.arange(len(offsets)) * scheme.chunks,
        )
        return {
            "n_shingles": np.diff(offsets),
            "set_high": high,
            "set_low": low,
            "signature": signatures,
        }

    sketch_schema = (
        "n_shingles bigint, set_high bigint, set_low bigint, signature array<bigint>"
    )
    sketches = with_text_columns(texts, "text", sketch_schema, lambda: sketch_batch)
    return sketches.drop("text").withColumn("row", F.monotonically_increasing_id())


def _label_components(
    nodes: DataFrame,
    texts: DataFrame,
    scheme: MinHashScheme,
    joiner: SimilarityJoiner,
    tile_shingles: int,
) -> DataFrame:
    """Return the connected component ``label`` of each ``node`` that has an edge."""
    members = _find_cluster_members(nodes, texts, scheme)
    hub = F.max_by("node", "centrality").alias("hub")
    clusters = stored(
        members.groupBy("cluster").agg(_slice_count(tile_shingles), hub), "clusters"
    )
    edges = _verify_candidate_pairs(
        _build_initial_tiles(members, clusters), ["cluster", "slice"], joiner
    )
    labels = stored(compute_component_labels(edges), "labels")

    split_clusters = clusters.where("slices > 1").select("cluster")
    if split_clusters.isEmpty():
        return labels
    members = members.join(broadcast_if_small(split_clusters), "cluster", "left_semi")
    assignments = _assign_tiles(
        _with_tile_sides(members.drop("text"), labels, tile_shingles // 2), scheme
    )
    tiles = assignments.join(members.select("node", "signature", "text"), "node")
    return compute_component_labels(
        edges.unionByName(
            _verify_candidate_pairs(tiles, ["low_side", "high_side"], joiner)
        )
    )


def _find_cluster_members(
    nodes: DataFrame, texts: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    """Return nodes that share a key, with their ``cluster``, ``centrality``, ``weight``, ``signature`` and ``text``."""
    # Repartition first: the exploded keys are many times larger than the signatures and would overload the scan tasks.
    signatures = nodes.select("node", "signature").repartition(
        get_shuffle_partitions(nodes.sparkSession), "node"
    )
    keys = explode_signature_keys(signatures, scheme)
    buckets = (
        keys.groupBy("key")
        .agg(F.min("node").alias("first"), F.count("*").alias("size"))
        .where("size > 1")
    )
    entries = stored(
        salted_join(keys, stored(buckets, "buckets"), ["key"]).drop("key"), "entries"
    )

    clusters = compute_component_labels(
        entries.selectExpr("node AS a", "first AS b")
    ).withColumnRenamed("label", "cluster")
    members = (
        entries.groupBy("node")
        .agg(F.sum("size").alias("centrality"))
        .join(clusters, "node")
        .join(nodes, "node")
    )
    weight = (F.col("n_shingles") + _NODE_WEIGHT).alias("weight")
    members = stored(
        members.select("node", "cluster", "centrality", weight, "origin", "signature"),
        "members",
    )
    member_texts = texts.join(
        broadcast_if_small(members.select("origin")), "origin", "left_semi"
    ).dropDuplicates(["origin"])
    return stored(members.join(member_texts, "origin").drop("origin"), "texts")


def _build_initial_tiles(members: DataFrame, clusters: DataFrame) -> DataFrame:
    """Assign each member to one ``slice`` of its cluster, and replicate the cluster's hub to every slice."""
    hubs = members.join(
        clusters.where("slices > 1").select(F.col("hub").alias("node"), "slices"),
        "node",
    )
    hubs = hubs.withColumn(
        "slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    )
    unreplicated = salted_join(
        members, broadcast_if_small(clusters), ["cluster"]
    ).where("slices = 1 OR node != hub")
    tiles = unreplicated.drop("hub").withColumn("slice", _slice_id()).unionByName(hubs)
    return tiles.withColumns({"label": F.col("node"), "side": F.col("node")})


def _with_tile_sides(
    members: DataFrame, labels: DataFrame, side_shingles: int
) -> DataFrame:
    """Add each member's current component ``label``, partition group (``party``) and slice of that group (``side``).

    A large component gets its own partition group, whose slices need not be compared with each other. The small
    components of a cluster share one ``mixed`` partition group.
    """
    members = members.join(labels, "node", "left").withColumn(
        "label", F.coalesce("label", "node")
    )
    large_components = (
        members.groupBy("label")
        .agg((F.sum("weight") > side_shingles).alias("large"))
        .where("large")
    )
    members = _join_lookup(members, large_components, ["label"], "left").withColumn(
        "mixed", F.col("large").isNull()
    )
    group_id = F.xxhash64(
        "mixed", F.when(F.col("mixed"), F.col("cluster")).otherwise(F.col("label"))
    )
    members = stored(
        members.select(
            "node", "label", "weight", "signature", "mixed", group_id.alias("party")
        ),
        "parties",
    )
    members = _join_lookup(
        members, members.groupBy("party").agg(_slice_count(side_shingles)), ["party"]
    )
    return members.withColumn("side", F.xxhash64("party", _slice_id())).drop(
        "weight", "slices"
    )


def _assign_tiles(members: DataFrame, scheme: MinHashScheme) -> DataFrame:
    """Assign nodes to tiles (``low_side``, ``high_side``) covering the candidate pairs that are not yet connected."""
    # Pre-aggregate each bucket's nodes by side, so the join below has one row per side rather than per node.
    bucket_sides = explode_signature_keys(members, scheme).groupBy(
        "key", "party", "mixed", "side"
    )
    bounds = F.min("label").alias("lowest"), F.max("label").alias("highest")
    bucket_sides = stored(
        bucket_sides.agg(
            F.collect_list(F.struct("node", "label")).alias("nodes"), *bounds
        ),
        "guests",
    )
    bucket_groups = bucket_sides.groupBy("key", F.col("party").alias("host")).agg(
        F.collect_list("side").alias("sides"),
        F.min("lowest").alias("host_lowest"),
        F.max("highest").alias("host_highest"),
    )
    side_pairs = (
        salted_join(bucket_sides, stored(bucket_groups, "hosts"), ["key"])
        .where(
            "(mixed OR party != host) AND least(lowest, host_lowest) < greatest(highest, host_highest)"
        )
        .select("side", "nodes", F.explode("sides").alias("other"))
        .groupBy("side", "other")
        .agg(F.array_distinct(F.flatten(F.collect_set("nodes"))).alias("nodes"))
        .select("side", "other", F.inline("nodes"))
    )
    return side_pairs.select(
        F.least("side", "other").alias("low_side"),
        F.greatest("side", "other").alias("high_side"),
        "node",
        "label",
        F.when(F.col("side") == F.col("other"), F.col("node"))
        .otherwise(F.col("side"))
        .alias("side"),
    )


def _verify_candidate_pairs(
    tiles: DataFrame, tile_keys: list[str], joiner: SimilarityJoiner
) -> DataFrame:
    tiles = tiles.select(
        *tile_keys, "node", "label", "side", "signature", "text"
    ).groupBy(*tile_keys)
    return stored(
        tiles.applyInArrow(lambda rows: joiner.links(rows), "a bigint, b bigint"),
        "links",
    )


def _slice_count(target_weight: int) -> Column:
    return F.least(F.ceil(F.sum("weight") / target_weight), F.count("*")).alias(
        "slices"
    )


def _slice_id() -> Column:
    return F.pmod(F.xxhash64("node"), F.col("slices"))


def _join_lookup(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose join keys may be heavily skewed, to a narrow ``lookup`` table with one row per key."""
    return salted_join(df, broadcast_if_small(stored(lookup, "lookup")), keys, how)
