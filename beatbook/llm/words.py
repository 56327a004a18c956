"""Split texts into words, hash words and word sequences, and cache per-word results."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from beatbook.llm.arrays import to_string_array, lengths_to_offsets

MAX_CACHE_BYTES = 24 * 2**20

# Odd 64-bit multipliers with well-mixed bits: the golden ratio, and the first constant of SplitMix64.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def split_words(texts: pa.LargeStringArray) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Split texts on ASCII whitespace. Return the flattened non-empty words and each text's offset into them."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
    return (
        (words, offsets)
        if non_empty.all()
        else (words.filter(non_empty), lengths_to_offsets(non_empty)[offsets])
    )


def split_at_boundaries(
    data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Split the texts in ``data`` before each byte flagged in ``split_mask``. Return the parts and per-text offsets."""
    is_boundary = np.append(split_mask, True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_string_array(data, boundaries), np.searchsorted(boundaries, offsets)


def to_python_strings(words: pa.Array) -> list:
    """Convert an Arrow array of words to a Python list."""
    return words.to_numpy(zero_copy_only=False).tolist()


def dictionary_encode_words(
    words: pa.LargeStringArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of the distinct words and each word's index into them."""
    encoded = words.dictionary_encode()
    distinct = to_python_strings(encoded.dictionary.cast(pa.large_binary()))
    return (
        np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)),
        encoded.indices.to_numpy(),
    )


def hash_words(words: pa.LargeStringArray) -> np.ndarray:
    """Return the 64-bit hash of each word."""
    hashes, indices = dictionary_encode_words(words)
    return hashes[indices]


def extend_hashes(hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Return the updated sequence hashes after appending one element to each sequence."""
    mixed = hashes * _GOLDEN_RATIO_64
    mixed += next_values
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MIX_MULTIPLIER
    return mixed


class WordCache:
    """Memoize a vectorized per-word function so that it only runs on cache misses.

    Most words in a text are repeats. When the cache exceeds ``max_bytes`` it evicts the newer half, because frequent
    words tend to appear first and so are in the older half.
    """

    def __init__(
        self,
        compute: Callable[[pa.LargeStringArray], pa.Array],
        max_bytes: int = MAX_CACHE_BYTES,
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.large_string())
        self._results = compute(self._words)

    def __call__(self, words: pa.LargeStringArray) -> pa.Array:
        while (
            len(self._words)
            and self._words.nbytes + self._results.nbytes > self._max_bytes
        ):
            half = len(self._words) // 2
            self._words, self._results = self._words[:half], self._results[:half]

        encoded = words.dictionary_encode()
        dictionary_idx = (
            pc.index_in(self._words, value_set=encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        cache_idx = np.full(len(encoded.dictionary), -1)
        cache_idx[dictionary_idx[dictionary_idx >= 0]] = np.flatnonzero(
            dictionary_idx >= 0
        )

        new_words = encoded.dictionary.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._results = pa.concat_arrays([self._results, self._compute(new_words)])
        return self._results.take(cache_idx[encoded.indices.to_numpy()])
