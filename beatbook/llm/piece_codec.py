"""SentencePiece encoding with a vectorized Viterbi search, and the matching decoder.

Words of equal length are batched into a matrix of code points and processed one character position at a time. Hashes
of the substrings ending at each position are looked up in the sorted piece keys, and a single argmax over the matches
gives every word's backpointer. The ids match the ``sentencepiece`` library, which is only used here for normalisation.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook.llm.arrays import (
    to_list_array,
    to_string_array,
    iter_bounded_slices,
    flatten_string_array,
    flatten_list_array,
    lengths_to_offsets,
    expand_ranges,
)
from beatbook.llm.batches import SLICE_BYTES, TextProcessor, with_text_columns
from beatbook.llm.piece_model import PieceModel
from beatbook.llm.vocabularies import SENTENCEPIECE_FILE, read_tokenizer
from beatbook.llm.words import WordCache, to_python_strings

_HASH_BASE = 0x9E3779B97F4A7C15
_EMPTY_HASH = 1
_MATRIX_CELLS = 2**18
# Longer words rarely share a length, so they are padded and bucketed into one matrix per power of two.
_EXACT_LENGTHS = 16
# Break-even batch size: one vectorized step costs as much as a plain loop step over this many words.
_FEW_WORDS = 16
# Invalid UTF-8 bytes are decoded as lone surrogates, then mapped to the replacement character.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)


def encode_pieces(
    docs: DataFrame,
    model_path: str | None = None,
    *,
    text: str = "text",
    check_round_trip: bool = False
) -> DataFrame:
    """Tokenize each full text with a unigram or BPE model and add ``ids`` and ``n_tokens``, without a shuffle.

    With ``check_round_trip``, also add ``round_trip``, which is true if decoding the ids reproduces the text. It is
    false if normalisation changes the text or the text contains the space marker U+2581. Null and empty texts have no
    ids and pass the check. All rows are kept, including duplicates, and existing columns of the same name are replaced.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer(model_path, SENTENCEPIECE_FILE)
    )

    def create_processor() -> TextProcessor:
        model = PieceModel(model_broadcast.value)
        encode = PieceEncoder(model)
        decode = PieceDecoder(model)

        def encode_batch(texts: pa.LargeStringArray) -> dict:
            ids, offsets = encode(texts)
            columns = {"ids": to_list_array(ids, offsets), "n_tokens": np.diff(offsets)}
            if check_round_trip:
                columns["round_trip"] = pc.equal(decode(ids, offsets), texts)
            return columns

        return encode_batch

    added_schema = "ids array<int>, n_tokens bigint" + (
        ", round_trip boolean" if check_round_trip else ""
    )
    return with_text_columns(docs, text, added_schema, create_processor)


def decode_pieces(
    df: DataFrame,
    model_path: str | None = None,
    *,
    ids: str = "ids",
    text: str = "text"
) -> DataFrame:
    """Decode the array column ``ids`` into the column ``text``, replacing it if it exists.

    A null or empty array decodes to an empty string. Null and out-of-vocabulary ids decode to the unknown piece, and
    invalid UTF-8 bytes to U+FFFD.
    """
    model_broadcast = df.sparkSession.sparkContext.broadcast(
        read_tokenizer(model_path, SENTENCEPIECE_FILE)
    )

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode = PieceDecoder(PieceModel(model_broadcast.value))
        for batch in batches:
            lengths = batch.value_lengths().fill_null(0).to_numpy()
            for batch_slice in iter_bounded_slices(lengths, SLICE_BYTES):
                token_ids = batch[batch_slice].flatten().fill_null(-1).to_numpy()
                yield decode(token_ids, lengths_to_offsets(lengths[batch_slice])).cast(
                    pa.string()
                )

    return df.withColumn(
        text, F.arrow_udf(decode_batches, "string")(F.col(ids).cast("array<bigint>"))
    )


class PieceEncoder:
    """Encodes texts as token ids. Ties between paths are broken in favor of the longer last piece."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._scores = np.array(model.scores)
        self._longest = max(map(len, model.pieces))

        # Index every prefix of every piece, so a substring can be pruned as soon as no piece starts with it.
        hashes = {"": _EMPTY_HASH}
        for piece in model.pieces:
            for size in range(len(piece)):
                if piece[: size + 1] not in hashes:
                    hashes[piece[: size + 1]] = (
                        hashes[piece[:size]] * _HASH_BASE + ord(piece[size])
                    ) % 2**64
        prefixes = sorted(hashes.keys() - {""}, key=hashes.get)
        self._keys = np.array([hashes[prefix] for prefix in prefixes], np.uint64)
        self._key_pieces = np.array(
            [model.pieces.get(prefix, -1) for prefix in prefixes], np.int32
        )
        self._key_endings = np.array(
            [ord(prefix[-1]) for prefix in prefixes], np.uint32
        )
        if (self._keys[1:] == self._keys[:-1]).any():
            raise ValueError("two pieces of the model have the same hash")
        self._memo = WordCache(self._encode_words)

    def __call__(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of ``texts`` and each text's offset into them."""
        words, word_offsets = self._model.words(texts)
        ids, offsets = flatten_list_array(self._memo(words))
        return ids, offsets[word_offsets]

    def _encode_words(self, words: pa.LargeStringArray) -> pa.ListArray:
        code_points = np.frombuffer(
            flatten_string_array(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        lengths = pc.utf8_length(words).to_numpy()
        offsets = lengths_to_offsets(lengths)
        widths = np.where(
            lengths <= _EXACT_LENGTHS,
            lengths,
            2 ** np.ceil(np.log2(lengths)).astype(np.int64),
        )

        piece_by_end = np.full(len(code_points), -1, np.int32)
        for width in np.unique(widths):
            bucket = np.flatnonzero(widths == width)
            for batch_slice in iter_bounded_slices(widths[bucket], _MATRIX_CELLS):
                starts = offsets[bucket[batch_slice]]
                ends = lengths[bucket[batch_slice]]
                matrix = code_points.take(
                    np.arange(ends.max())[:, None] + starts, mode="clip"
                )
                pieces, sizes = (
                    self._search(matrix)
                    if len(starts) >= _FEW_WORDS
                    else self._search_each(matrix)
                )
                word_idx = np.arange(len(starts))
                while len(word_idx):
                    piece_by_end[starts[word_idx] + ends - 1] = pieces[ends, word_idx]
                    ends = ends - sizes[ends, word_idx]
                    word_idx = word_idx[ends > 0]
                    ends = ends[ends > 0]
        return self._tokens(piece_by_end, code_points, offsets)

    def _search(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the id and size of the best path's last piece for every prefix, given one word per matrix column."""
        length, n_words = code_points.shape
        unknown_id = self._model.unknown
        all_words = np.arange(n_words)
        best_scores = np.zeros((length + 1, n_words))
        pieces = np.full((length + 1, n_words), unknown_id, np.int32)
        sizes = np.zeros((length + 1, n_words), np.int32)

        word_idx = np.zeros(0, np.int64)
        start = np.zeros(0, np.int64)
        hashes = np.zeros(0, np.uint64)
        for end in range(1, length + 1):
            word_idx = np.concatenate([all_words, word_idx])
            start = np.concatenate([np.full(n_words, end - 1), start])
            last_chars = code_points[end - 1, word_idx]
            hashes = (
                np.concatenate([np.full(n_words, _EMPTY_HASH, np.uint64), hashes])
                * np.uint64(_HASH_BASE)
                + last_chars
            )
            slots = np.minimum(self._keys.searchsorted(hashes), len(self._keys) - 1)
            # If the hash and last character both match, the previous hash matched too, so there are no false positives.
            is_prefix = (self._keys[slots] == hashes) & (
                self._key_endings[slots] == last_chars
            )
            piece_ids = np.where(is_prefix, self._key_pieces[slots], -1)
            piece_ids[:n_words][piece_ids[:n_words] < 0] = unknown_id

            hits = np.flatnonzero(piece_ids >= 0)
            hits = hits[
                self._may_follow(pieces[start[hits], word_idx[hits]], piece_ids[hits])
            ]
            min_start = max(0, end - self._longest)
            scores = np.full((n_words, end - min_start), -np.inf)
            scores[word_idx[hits], start[hits] - min_start] = (
                best_scores[start[hits], word_idx[hits]] + self._scores[piece_ids[hits]]
            )
            best_idx = scores.argmax(axis=1)
            best_hits = hits[start[hits] - min_start == best_idx[word_idx[hits]]]
            best_scores[end], sizes[end] = (
                scores[all_words, best_idx],
                end - min_start - best_idx,
            )
            pieces[end, word_idx[best_hits]] = piece_ids[best_hits]
            word_idx = word_idx[is_prefix]
            start = start[is_prefix]
            hashes = hashes[is_prefix]
        return pieces, sizes

    def _search_each(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scalar version of :meth:`_search`, so a single million-character word takes seconds rather than minutes."""
        model = self._model
        adjacency = self._model.steps
        paths = []
        for word in (column.tobytes().decode("utf-32-le") for column in code_points.T):
            best_scores = [0.0]
            pieces = [model.unknown]
            sizes = [0]
            for end in range(1, len(word) + 1):
                max_score = -math.inf
                best_piece = model.unknown
                size = 0
                for start in range(max(0, end - self._longest), end):
                    piece = model.pieces.get(
                        word[start:end], model.unknown if start == end - 1 else None
                    )
                    if (
                        piece is None
                        or best_scores[start] + model.scores[piece] <= max_score
                    ):
                        continue
                    if (
                        adjacency is None
                        or adjacency[pieces[start] * adjacency.width + piece]
                    ):
                        max_score = best_scores[start] + model.scores[piece]
                        best_piece = piece
                        size = end - start
                best_scores.append(max_score)
                pieces.append(best_piece)
                sizes.append(size)
            paths.append(np.array([pieces, sizes], np.int32))
        return tuple(np.stack(paths, axis=2))

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        adjacency = self._model.steps
        if adjacency is None:
            return np.ones(len(left), bool)
        pairs = pa.array(
            left.astype(np.int64) * adjacency.width + right
        ).dictionary_encode()
        allowed = np.fromiter(
            map(adjacency.__getitem__, to_python_strings(pairs.dictionary)), bool
        )
        return allowed[pairs.indices.to_numpy()]

    def _tokens(
        self, piece_by_end: np.ndarray, code_points: np.ndarray, offsets: np.ndarray
    ) -> pa.ListArray:
        """Return each word's ids. Unknown characters use byte fallback if available, or else one token per run."""
        byte_ids = self._model.byte_ids
        is_unknown = piece_by_end == self._model.unknown
        token_counts = (piece_by_end >= 0).astype(np.int64)
        if not byte_ids:
            continues_run = is_unknown & np.roll(is_unknown, 1)
            continues_run[offsets[:-1]] = False
            token_counts[continues_run] = 0
            return to_list_array(
                np.repeat(piece_by_end, token_counts),
                lengths_to_offsets(token_counts)[offsets],
            )

        unknown_chars = code_points[is_unknown]
        token_counts[is_unknown] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], unknown_chars, "right"
        )
        ids = np.repeat(piece_by_end, token_counts)
        token_offsets = lengths_to_offsets(token_counts)
        fallback_ids = [
            byte_ids[byte]
            for byte in unknown_chars.tobytes().decode("utf-32-le").encode()
        ]
        ids[expand_ranges(token_offsets[:-1][is_unknown], token_counts[is_unknown])] = (
            fallback_ids
        )
        return to_list_array(ids, token_offsets[offsets])


class PieceDecoder:
    """Decodes token ids to text, stripping the leading space added by the model."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._size = len(model.surfaces)
        leading_surfaces = list(model.surfaces)
        if model.adds_space or model.squeezes_spaces:
            for piece_id in model.pieces.values():
                leading_surfaces[piece_id] = leading_surfaces[piece_id].removeprefix(
                    b" "
                )
        self._surfaces = pa.array(model.surfaces + leading_surfaces, pa.large_binary())
        self._opens_text = np.array(
            list(
                map(bool, leading_surfaces if model.squeezes_spaces else model.surfaces)
            )
        )

    def __call__(self, ids: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._model.unknown)
        n_nonempty_before = lengths_to_offsets(self._opens_text[ids])
        at_start = n_nonempty_before[:-1] == np.repeat(
            n_nonempty_before[offsets[:-1]], np.diff(offsets)
        )
        data, byte_offsets = flatten_string_array(
            self._surfaces.take(ids + self._size * at_start)
        )
        # Control ids decode to nothing, but the bytes on either side must not combine into one character.
        bounds = np.union1d(
            offsets, np.flatnonzero(byte_offsets[1:] == byte_offsets[:-1])
        )
        segments = list(
            map(
                _decode_utf8,
                to_python_strings(
                    to_string_array(data, byte_offsets[bounds], pa.large_binary())
                ),
            )
        )
        texts = [
            "".join(segments[start:stop])
            for start, stop in pairwise(bounds.searchsorted(offsets))
        ]
        return pa.array(texts, pa.large_string())


def _decode_utf8(spelled: bytes) -> str:
    try:
        return spelled.decode()
    except UnicodeDecodeError:
        return spelled.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
