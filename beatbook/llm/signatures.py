"""Shingle sets, b-bit MinHash signatures, and join keys for a multi-index Hamming join on the signatures.

See Li and Koenig, "b-bit minwise hashing", 2010, and Norouzi, Punjani and Fleet, "Fast search in Hamming space with
multi-index hashing", 2012.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from beatbook.llm.arrays import (
    iter_bounded_slices,
    lengths_to_offsets,
    expand_ranges,
    sum_segments,
)
from beatbook.llm.words import extend_hashes, hash_words, split_words

_SEED = 42
# Number of 32-bit hashes per batch, small enough to stay in CPU cache while all permutations are applied.
_CACHED_SHINGLES = 2**16
_EPSILON = 1e-9


def compute_shingle_sets(
    texts: pa.LargeStringArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles, and per-text offsets.

    Only ASCII letters are lowercased. A text with fewer than ``width`` words has one shingle, or none if it has no words.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    lengths = np.diff(offsets)
    # Zero-pad each text so shingles never cross into the next one and short texts still fill a shingle.
    padded = np.insert(hash_words(words), np.repeat(offsets[1:], width), 0)
    ngram_hashes = padded
    for step in range(1, width):
        ngram_hashes = extend_hashes(ngram_hashes[:-1], padded[step:])
    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    shingles = ngram_hashes[
        expand_ranges(offsets[:-1] + width * np.arange(len(texts)), counts)
    ]

    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first = shingles != np.roll(shingles, 1)
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], lengths_to_offsets(is_first)[offsets]


@dataclass(frozen=True)
class MinHashScheme:
    """Signature layout: ``chunks`` integers, each packing ``chunk_symbols`` MinHash values of ``bits`` bits.

    The Hamming distance between two signatures is the number of differing symbols. Within :attr:`radius`, at least one
    chunk differs in at most ``chunk_errors`` symbols. Each chunk has a join key for every way of masking that many
    symbols, so all such pairs share a key. Nearly all similar pairs beyond the radius do too: with the defaults, two
    sets with similarity 0.75 share no key with probability 1e-8.
    """

    chunks: int = 24
    chunk_symbols: int = 6
    chunk_errors: int = 1
    bits: int = 10

    def __post_init__(self):
        if (
            not 0 <= self.chunk_errors < self.chunk_symbols
            or not 0 < self.bits * self.chunk_symbols < 64
        ):
            raise ValueError(
                "a chunk needs more symbols than errors, in at most 63 bits"
            )

    @property
    def symbols(self) -> int:
        """The number of MinHash values in a signature."""
        return self.chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which two signatures are guaranteed to share a join key."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def masks(self) -> list[int]:
        """Return a mask of the chunk bits that must match for each combination of symbols allowed to differ."""
        symbol_masks = [
            (2**self.bits - 1) << self.bits * position
            for position in range(self.chunk_symbols)
        ]
        return [
            sum(subset)
            for subset in combinations(
                symbol_masks, self.chunk_symbols - self.chunk_errors
            )
        ]

    def hopeless_distance(self, similarity: float) -> int:
        """Return the smallest distance beyond the radius with negligible tail probability at this similarity."""
        tail_probability = 0.0
        for distance in range(self.symbols, self.radius, -1):
            n_equal = self.symbols - distance
            tail_probability += (
                math.comb(self.symbols, distance)
                * (1 - similarity) ** distance
                * similarity**n_equal
            )
            if tail_probability > _EPSILON:
                return distance + 1
        return self.radius + 1

    def sign(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each set's signature as a row of chunks. The signature of an empty set is not meaningful."""
        permutation_ids = np.arange(self.symbols, dtype=np.uint64)
        multipliers = (
            extend_hashes(permutation_ids, np.uint64(_SEED)) >> np.uint64(32)
        ).astype(np.uint32) | 1
        sizes = np.diff(offsets)
        nonempty = np.flatnonzero(sizes)
        hashes = (shingles >> np.uint64(32)).astype(np.uint32) | 1
        bounds = lengths_to_offsets(sizes[nonempty])

        min_hashes = np.zeros((self.symbols, len(nonempty)), np.uint32)
        for batch in iter_bounded_slices(sizes[nonempty], _CACHED_SHINGLES):
            batch_hashes = hashes[bounds[batch.start] : bounds[batch.stop]]
            starts = bounds[batch] - bounds[batch.start]
            for row, multiplier in zip(min_hashes, multipliers, strict=True):
                np.minimum.reduceat(batch_hashes * multiplier, starts, out=row[batch])

        symbols = np.zeros((len(sizes), self.symbols), np.int64)
        symbols[nonempty] = extend_hashes(
            min_hashes.T.astype(np.uint64), permutation_ids
        ) >> np.uint64(64 - self.bits)
        return (
            symbols.reshape(-1, self.chunks, self.chunk_symbols) << self._shifts()
        ).sum(axis=2)

    def unpack(self, signatures: np.ndarray) -> np.ndarray:
        """Unpack signatures into symbols indexed by row, chunk and position."""
        max_symbol = 2**self.bits - 1
        return (signatures[:, :, None] >> self._shifts() & max_symbol).astype(
            np.min_scalar_type(max_symbol)
        )

    def _shifts(self) -> np.ndarray:
        return self.bits * np.arange(self.chunk_symbols)


class SimilarityJoiner:
    """Joins a bounded number of texts on their signatures and verifies candidate pairs on the full shingle sets."""

    def __init__(self, scheme: MinHashScheme, width: int, threshold: float):
        self._scheme, self._width = scheme, width
        self._least, self._whole = (
            Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
        )
        self._hopeless = scheme.hopeless_distance(threshold)

    def links(self, tile: pa.Table) -> pa.Table:
        """Return enough edges (``a``, ``b``) to form the same connected components as all similar pairs in ``tile``.

        Each row has a ``node``, its ``signature`` and ``text``, the ``label`` of its current component, and a ``side``.
        Pairs that are on the same side or already connected are skipped.
        """
        tile = tile.sort_by([("side", "ascending"), ("node", "ascending")])
        nodes, sides, labels = (
            tile[name].to_numpy().copy() for name in ("node", "side", "label")
        )
        symbols = self._scheme.unpack(
            tile["signature"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(nodes), -1)
        )
        shingles, offsets = compute_shingle_sets(
            tile["text"].combine_chunks().cast(pa.large_string()), self._width
        )
        sizes = np.diff(offsets)

        # Only shingles that occur in multiple rows can be in an intersection, so their count is an upper bound on its size.
        _, shingle_ids, doc_freqs = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        is_shared = doc_freqs[shingle_ids] > 1
        shingle_ids = shingle_ids[is_shared]
        offsets = lengths_to_offsets(is_shared)[offsets]
        n_shared = np.diff(offsets)
        last_seen_row = np.full(len(doc_freqs), -1, np.int32)

        edges = []
        for row, next_side_start in enumerate(sides.searchsorted(sides, "right")):
            candidates = next_side_start + np.flatnonzero(
                labels[next_side_start:] != labels[row]
            )
            candidates = candidates[
                self._similar(
                    np.minimum(n_shared[row], n_shared[candidates]),
                    sizes[row] + sizes[candidates],
                )
            ]
            if not len(candidates):
                continue
            distances = (symbols[candidates] != symbols[row]).sum(axis=2)
            candidates = candidates[
                (distances.min(axis=1) <= self._scheme.chunk_errors)
                & (distances.sum(axis=1) < self._hopeless)
            ]
            last_seen_row[shingle_ids[offsets[row] : offsets[row + 1]]] = row
            in_both = (
                last_seen_row[
                    shingle_ids[
                        expand_ranges(offsets[candidates], n_shared[candidates])
                    ]
                ]
                == row
            )
            candidates = candidates[
                self._similar(
                    sum_segments(in_both, lengths_to_offsets(n_shared[candidates])),
                    sizes[row] + sizes[candidates],
                )
            ]
            matched_labels, first_idx = np.unique(labels[candidates], return_index=True)
            edges += [(nodes[row], node) for node in nodes[candidates[first_idx]]]
            labels[np.isin(labels, matched_labels)] = labels[row]
        endpoints = np.array(edges, np.int64).reshape(-1, 2)
        return pa.table({"a": endpoints[:, 0], "b": endpoints[:, 1]})

    def _similar(
        self, intersection_sizes: np.ndarray, summed_sizes: np.ndarray
    ) -> np.ndarray:
        return self._whole * intersection_sizes >= self._least * (
            summed_sizes - intersection_sizes
        )
