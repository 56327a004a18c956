import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from beatbook.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    explode_signature_keys,
)
from beatbook.llm.signatures import MinHashScheme, compute_shingle_sets
from tests.compare import collect_tuples
from tests.llm.samples import EDGE_CASE_TEXTS, create_documents_df, generate_words


def brute_force_clusters(texts: list) -> list[tuple]:
    word_lists = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, min(len(words), 1)))
        }
        for words in word_lists
    ]
    groups = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            groups[a] != groups[b]
            and shingle_sets[a]
            and 100 * len(shingle_sets[a] & shingle_sets[b])
            >= 75 * len(shingle_sets[a] | shingle_sets[b])
        ):
            low, high = sorted((groups[a], groups[b]))
            groups = [low if group == high else group for group in groups]
    return [
        (doc_id, len(shingle_sets[doc_id]), group, doc_id == group)
        for doc_id, group in enumerate(groups)
    ]


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate many variants near the similarity threshold, overlapping windows, and short texts sharing a prefix."""
    rng = random.Random(seed)

    def make_variant(words: list[str], num_changes: int) -> list[str]:
        changed_positions = set(rng.sample(range(len(words)), num_changes))
        return [
            generate_words(rng, 1, 2)[0] if i in changed_positions else word
            for i, word in enumerate(words)
        ]

    base_words = generate_words(rng, 80)
    chain_words = generate_words(rng, 500)
    prefix = generate_words(rng, 20)
    texts = [make_variant(base_words, rng.randrange(5)) for _ in range(200)]
    texts += [chain_words[start : start + 74] for start in range(0, 400, 10)]
    texts += [prefix + generate_words(rng, rng.randrange(9)) for _ in range(60)]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize("tile_shingles", [500_000, 8_000])
def test_groups_match_brute_force_regardless_of_tile_size(spark, tile_shingles):
    texts = (
        generate_near_duplicates(0)
        + EDGE_CASE_TEXTS * 2
        + ["ONE", "É x", "é x", "a b c d e", "a b c d", "A  b\nc d"]
    )
    docs_df = create_documents_df(spark, texts, node=texts, origin=texts, kept=texts)
    assert sorted(
        collect_tuples(find_near_duplicate_groups(docs_df, tile_shingles=tile_shingles))
    ) == brute_force_clusters(texts)


@pytest.mark.parametrize(
    "scheme",
    [
        MinHashScheme(),
        MinHashScheme(chunks=5, chunk_symbols=12, chunk_errors=2, bits=1),
    ],
)
def test_signatures_within_hamming_radius_share_a_key(spark, scheme):
    rng = random.Random(0)

    def make_chunk(num_errors: int) -> int:
        return sum(
            1 << scheme.bits * position
            for position in rng.sample(range(scheme.chunk_symbols), num_errors)
        )

    # Worst case: errors are spread evenly, leaving only one chunk within its error tolerance.
    mismatch_threshold = scheme.chunk_errors + 1
    signatures = [
        [
            make_chunk(mismatch_threshold - (chunk == row))
            for chunk in range(scheme.chunks)
        ]
        for row in range(scheme.chunks + 1)
    ]
    nodes_df = spark.createDataFrame(
        [(-1, [0] * scheme.chunks), *enumerate(signatures)],
        "node bigint, signature array<bigint>",
    )
    node_keys = collect_tuples(explode_signature_keys(nodes_df, scheme))
    reference_keys = {key for node, key in node_keys if node == -1}
    assert np.count_nonzero(scheme.unpack(np.array(signatures[:1]))) == scheme.radius
    assert {node for node, key in node_keys if key in reference_keys} == set(
        range(-1, scheme.chunks)
    )


@pytest.mark.parametrize("shingles", [4, 40, 400])
def test_signature_distances_are_binomial(shingles):
    rng, scheme = random.Random(0), MinHashScheme()
    originals = [generate_words(rng, shingles + 4) for _ in range(1_000)]
    texts = [
        " ".join(words)
        for original in originals
        for words in (original, original[shingles // 4 :])
    ]
    symbols = scheme.unpack(
        scheme.sign(*compute_shingle_sets(pa.array(texts, pa.large_string()), 5))
    )
    distances = (symbols[::2] != symbols[1::2]).sum(axis=(1, 2))
    assert distances.mean() == pytest.approx(scheme.symbols / 4, rel=0.02)
    assert distances.var() == pytest.approx(scheme.symbols * 3 / 16, rel=0.2)


def test_keeps_one_row_per_group_with_null_and_duplicate_keys(spark):
    rows = [(1, "a"), (None, "c"), (3, None)] * 2 + [
        (2, "A"),
        (None, "a"),
        (2, "b"),
        (4, None),
    ]
    doc_ids, texts = map(list, zip(*rows, strict=True))
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, texts, doc_ids, origin=texts, stays=doc_ids)
    )
    expected = [(1, "a"), (2, "b"), (3, None), (4, None), (None, "c")]
    assert sorted(collect_tuples(deduplicated_df), key=repr) == [
        (doc_id, text, text, doc_id) for doc_id, text in expected
    ]
