"""Detect benchmark contamination in documents with approximate string matching.

Texts are compared as word sequences, ignoring case, punctuation and whitespace. An item that allows ``k`` word
insertions, deletions or substitutions is split into ``k + 1`` pieces. By the pigeonhole principle, every match contains
at least one piece unchanged. The window around each exact hit is then verified with Myers' bit-parallel edit distance
("A fast bit-vector algorithm for approximate string matching based on dynamic programming", 1999).
"""

import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook.llm.arrays import (
    to_list_array,
    iter_bounded_slices,
    flatten_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    expand_ranges,
    sum_segments,
)
from beatbook.llm.batches import (
    TextProcessor,
    iter_text_slices,
    make_temp_column_name,
    with_text_columns,
)
from beatbook.llm.steps import stored
from beatbook.llm.words import (
    WordCache,
    extend_hashes,
    hash_words,
    split_words,
    to_python_strings,
)

ERROR_RATE = 0.25
MIN_WORDS = 4
BLOCK_CHARACTERS = 8 * 2**20

_LEAK_TYPE = "struct<item_id: bigint, distance: int, item_words: int, end_word: int>"
_LEAK_ARRAY_TYPE = f"array<{_LEAK_TYPE}>"
# To limit join skew, documents matching the same piece or item are spread over up to this many salted keys.
_SALT_BUCKETS = 1024
_PREFILTER_BITS = 22
_WORDS_PER_BATCH = 2**20


def with_leaks(
    docs: DataFrame,
    items: DataFrame,
    *,
    text: str = "text",
    error_rate: float = ERROR_RATE,
    min_words: int = MIN_WORDS,
    block_characters: int = BLOCK_CHARACTERS,
    output: str = "leaks",
) -> DataFrame:
    """Add a ``leaks`` column listing the ``items`` (``item_id``, ``text``) that match within their edit budget.

    The edit budget is ``error_rate`` times the item's word count, rounded down, for items of any length.

    Each leak has the ``item_id``, the minimum word-level edit ``distance``, the item's length ``item_words``, and
    ``end_word``, the 1-based position in the document where the first best match ends. Leaks are sorted by these fields.

    Documents are searched in full regardless of length; null and empty ones have no leaks. All rows are preserved,
    including duplicates, and an existing ``leaks`` column is replaced. Items are deduplicated, a null ``item_id`` is
    reported as null, and items under ``min_words`` words are skipped as too short to indicate contamination. Items
    totalling at most ``block_characters`` characters are broadcast, which avoids shuffling the documents. Larger
    benchmarks are joined to the documents on piece hashes, with identical results.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1")
    items = stored(_prepare_items(items, error_rate, max(1, min_words)), "items")
    total_characters = items.agg(F.sum("characters")).first()[0] or 0
    search = (
        _search_by_broadcast
        if total_characters <= block_characters
        else _search_by_join
    )
    leaks_col = make_temp_column_name()
    return (
        search(docs, items, text, leaks_col)
        .withColumn(output, F.sort_array(leaks_col))
        .drop(leaks_col)
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Drop the documents in which :func:`with_leaks` finds a match, leaving the other rows unchanged."""
    leaks_col = make_temp_column_name()
    return (
        with_leaks(docs, items, output=leaks_col, **options)
        .where(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )


def find_best_match(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to a substring of ``text``, and the first such match's end.

    Each column of the distance matrix is encoded as two bit vectors marking its +1 and -1 vertical deltas.
    """
    match_masks: dict = {}
    for position, symbol in enumerate(pattern):
        match_masks[symbol] = match_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = match_masks.get(symbol, 0)
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_row_mask) - bool(horiz_neg & last_row_mask)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = distance, end
    return best


def _prepare_items(items: DataFrame, error_rate: float, min_words: int) -> DataFrame:
    """Deduplicate items, drop short ones, and add ``words``, ``budget``, ``pieces`` and the surrogate key ``item``."""

    def make_processor() -> TextProcessor:
        hasher = _WordHasher()
        return lambda texts: _split_into_pieces(*hasher(texts), error_rate, min_words)

    texts_df = (
        items.select(F.col("item_id").cast("bigint"), F.col("text").cast("string"))
        .where("text != ''")
        .distinct()
    )
    schema_ddl = "words array<bigint>, budget bigint, pieces array<struct<hash: bigint, start: bigint, length: bigint>>"
    split_df = with_text_columns(texts_df, "text", schema_ddl, make_processor).where(
        F.size("pieces") > 0
    )
    return split_df.withColumns(
        {"item": F.monotonically_increasing_id(), "characters": F.length("text")}
    ).drop("text")


def _split_into_pieces(
    words: np.ndarray, offsets: np.ndarray, error_rate: float, min_words: int
) -> dict:
    word_counts = np.diff(offsets)
    budgets = (word_counts * error_rate).astype(np.int64)

    piece_counts = np.where(word_counts >= min_words, budgets + 1, 0)
    item_idx = offsets_to_segment_ids(lengths_to_offsets(piece_counts))
    piece_idx = expand_ranges(np.zeros_like(piece_counts), piece_counts)
    starts = piece_idx * word_counts[item_idx] // piece_counts[item_idx]
    lengths = (piece_idx + 1) * word_counts[item_idx] // piece_counts[item_idx] - starts
    hashes = words[offsets[item_idx] + starts]
    for step in range(1, lengths.max(initial=0)):
        has_more_words = lengths > step
        hashes[has_more_words] = extend_hashes(
            hashes[has_more_words],
            words[(offsets[item_idx] + starts)[has_more_words] + step],
        )
    pieces = pa.StructArray.from_arrays(
        [hashes.view(np.int64), starts, lengths], ["hash", "start", "length"]
    )
    return {
        "words": to_list_array(words.view(np.int64), offsets),
        "budget": budgets,
        "pieces": to_list_array(pieces, lengths_to_offsets(piece_counts)),
    }


def _search_by_broadcast(
    docs: DataFrame, items: DataFrame, text: str, output: str
) -> DataFrame:
    broadcast_items = docs.sparkSession.sparkContext.broadcast(items.toArrow())
    return with_text_columns(
        docs,
        text,
        f"{output} {_LEAK_ARRAY_TYPE}",
        lambda: _LeakSearcher(broadcast_items.value, output),
    )


def _search_by_join(
    docs: DataFrame, items: DataFrame, text: str, output: str
) -> DataFrame:
    """Find leaks by joining documents to items on piece hashes, so no process needs all items in memory."""
    row_id_col = make_temp_column_name()
    docs = stored(
        docs.withColumn(row_id_col, F.monotonically_increasing_id()), "numbered"
    )
    texts_df = docs.select(
        F.col(row_id_col).alias("row"), F.col(text).cast("string").alias("text")
    )
    pieces_df = items.select("item", F.inline("pieces"))

    hits_df = _salted_join(
        stored(_find_candidate_ngrams(texts_df, pieces_df), "runs"), pieces_df, "hash"
    ).groupBy("row", "item")
    hits_df = stored(
        hits_df.agg(F.collect_set(F.col("place") - F.col("start")).alias("aligned")),
        "hits",
    )
    candidates_df = _salted_join(
        hits_df, items.select("item", "item_id", "words", "budget"), "item"
    )
    combined_df = texts_df.join(hits_df.select("row").distinct(), "row").unionByName(
        candidates_df, allowMissingColumns=True
    )
    sorted_df = combined_df.repartition("row").sortWithinPartitions(
        "row", F.asc_nulls_first("item")
    )
    leaks_df = sorted_df.mapInArrow(
        _verify_candidates, f"row bigint, leak {_LEAK_TYPE}"
    )

    doc_leaks_df = stored(
        leaks_df.groupBy("row").agg(F.collect_list("leak")).toDF(row_id_col, output),
        "leaks",
    )
    return (
        docs.join(doc_leaks_df, row_id_col, "left")
        .withColumn(output, F.coalesce(output, F.array().cast(_LEAK_ARRAY_TYPE)))
        .drop(row_id_col)
    )


def _salted_join(skewed_df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Inner join on ``key``, salting with a hash of ``row`` to spread hot keys across partitions."""
    salted_df = skewed_df.withColumn(
        "salt", F.pmod(F.xxhash64("row"), F.lit(_SALT_BUCKETS))
    )
    return salted_df.join(
        salted_df.select(key, "salt").distinct().join(lookup_df, key), [key, "salt"]
    ).drop("salt")


def _find_candidate_ngrams(texts_df: DataFrame, pieces: DataFrame) -> DataFrame:
    """Return ``row``, ``place`` and ``hash`` for n-grams passing a bitmap filter of piece hashes (64 bits per bucket)."""
    lengths = {piece.length for piece in pieces.select("length").distinct().collect()}
    buckets = pieces.groupBy(
        F.shiftrightunsigned("hash", 64 - _PREFILTER_BITS).alias("cell")
    )
    bucket_masks = buckets.agg(
        F.expr("bit_or(shiftleft(1L, int(hash & 63)))").alias("bits")
    ).toArrow()
    bitmap = np.zeros(2**_PREFILTER_BITS, np.int64)
    bitmap[bucket_masks["cell"].to_numpy()] = bucket_masks["bits"].to_numpy()
    broadcast_bitmap = texts_df.sparkSession.sparkContext.broadcast(
        bitmap.view(np.uint64)
    )

    def might_contain(hashes: np.ndarray) -> np.ndarray:
        return broadcast_bitmap.value[_prefilter_indices(hashes)] >> (
            hashes & np.uint64(63)
        ) & np.uint64(1)

    def extract_ngrams(words: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        positions, hashes = _filter_ngrams(words, lengths, might_contain)
        order = np.argsort(positions)
        ngram_offsets = positions[order].searchsorted(offsets)
        fields = [
            positions[order] - offsets[offsets_to_segment_ids(ngram_offsets)],
            hashes[order].view(np.int64),
        ]
        return to_list_array(
            pa.StructArray.from_arrays(fields, ["place", "hash"]), ngram_offsets
        )

    def make_processor() -> TextProcessor:
        hasher = _WordHasher()
        return lambda batch: {"runs": extract_ngrams(*hasher(batch))}

    schema_ddl = "runs array<struct<place: bigint, hash: bigint>>"
    return with_text_columns(texts_df, "text", schema_ddl, make_processor).select(
        "row", F.inline("runs")
    )


def _verify_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield verified leaks. Each text row must be followed by its candidate items, which may span batches."""
    leak_type = pa.struct(
        {
            "item_id": pa.int64(),
            "distance": pa.int32(),
            "item_words": pa.int32(),
            "end_word": pa.int32(),
        }
    )
    hasher = _WordHasher()
    last_doc_words = np.zeros(0, np.uint64)
    for batch in batches:
        for row_slice, texts in iter_text_slices(batch["text"]):
            is_text = batch["item"][row_slice].is_null().to_numpy(zero_copy_only=False)
            words, offsets = hasher(texts.filter(is_text))
            words = np.concatenate([last_doc_words, words])
            offsets = np.append(0, offsets + len(last_doc_words))
            last_doc_words = words[offsets[-2] :]
            if is_text.all():
                continue
            candidates = pa.Table.from_batches([batch[row_slice].filter(~is_text)])
            aligned_starts, hit_offsets = flatten_list_array(
                candidates["aligned"].combine_chunks()
            )
            items = offsets_to_segment_ids(hit_offsets)
            docs = is_text.cumsum()[~is_text][items]
            if leaks := _MatchVerifier(candidates)(
                words, offsets, [(docs, items, aligned_starts + offsets[docs])]
            ):
                row_ids = candidates["row"].to_numpy()[[item for _, item in leaks]]
                yield pa.record_batch(
                    {"row": row_ids, "leak": pa.array(list(leaks.values()), leak_type)}
                )


class _NormalisationTable(dict):
    """Translation table that drops invisible characters, pads ideographs with spaces and maps punctuation to spaces."""

    def __missing__(self, code_point: int) -> str:
        character = chr(code_point)
        category = unicodedata.category(character)
        if category[0] in "LMN":
            self[code_point] = (
                f" {character} "
                if unicodedata.east_asian_width(character) == "W"
                else character
            )
        else:
            self[code_point] = (
                "" if category == "Cf" else "\n" if character == "\n" else " "
            )
        return self[code_point]


class _WordHasher:
    """Tokenises and normalises texts, returning a flat array of word hashes and per-text offsets."""

    def __init__(self):
        self._spacing = _NormalisationTable()
        self._memo = WordCache(self._normalise)

    def __call__(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        raw_words, text_offsets = split_words(texts)
        words, offsets = flatten_list_array(self._memo(raw_words))
        return words, offsets[text_offsets]

    def _normalise(self, raw_words: pa.LargeStringArray) -> pa.ListArray:
        lines = (
            unicodedata.normalize("NFKC", "\n".join(to_python_strings(raw_words)))
            .casefold()
            .translate(self._spacing)
        )
        words, offsets = split_words(
            pa.array(lines.split("\n")[: len(raw_words)], pa.large_string())
        )
        return to_list_array(hash_words(words), offsets)


def _prefilter_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _PREFILTER_BITS)).view(np.int64)


class _HashPrefilter:
    """Fast approximate membership filter for hashes. Allows false positives but no false negatives."""

    def __init__(self, hashes: np.ndarray):
        self._marks = np.zeros(2**_PREFILTER_BITS, bool)
        self._marks[_prefilter_indices(hashes)] = True

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        return self._marks[_prefilter_indices(hashes)]


def _filter_ngrams(
    words: np.ndarray, lengths: set, prefilter: Callable
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the word n-grams of the given ``lengths`` that pass ``prefilter``."""
    ngram_hashes = words
    positions = [np.zeros(0, np.int64)]
    hashes = [np.zeros(0, np.uint64)]
    for length in range(1, max(lengths, default=0) + 1):
        if length in lengths:
            positions.append(np.flatnonzero(prefilter(ngram_hashes)))
            hashes.append(ngram_hashes[positions[-1]])
        ngram_hashes = extend_hashes(ngram_hashes[:-1], words[length:])
    return np.concatenate(positions), np.concatenate(hashes)


class _LeakSearcher:
    """Searches texts for matches against an in-memory table of benchmark items."""

    def __init__(self, items: pa.Table, output: str):
        pieces = items["pieces"].combine_chunks()
        hashes, starts, lengths = (
            field.to_numpy() for field in pieces.flatten().flatten()
        )
        order = np.argsort(hashes.view(np.uint64))
        self._hashes = hashes.view(np.uint64)[order]
        self._starts = starts[order]
        self._items = offsets_to_segment_ids(
            lengths_to_offsets(pieces.value_lengths().to_numpy())
        )[order]
        self._lengths = set(lengths.tolist())
        self._pieces = _HashPrefilter(self._hashes)
        self._output = output
        self._read = _WordHasher()
        self._verify = _MatchVerifier(items)

    def __call__(self, texts: pa.LargeStringArray) -> dict[str, list]:
        words, offsets = self._read(texts)
        leaks = [[] for _ in range(len(texts))]
        for (doc, _), leak in self._verify(
            words, offsets, self._piece_hits(words, offsets)
        ).items():
            leaks[doc].append(leak)
        return {self._output: leaks}

    def _piece_hits(self, words: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Yield each hit's document, item and implied item start in ``words``, batched to bound memory use."""
        positions, hashes = _filter_ngrams(words, self._lengths, self._pieces.passes)
        first_indices = self._hashes.searchsorted(hashes)
        counts = self._hashes.searchsorted(hashes, "right") - first_indices
        for chunk in iter_bounded_slices(counts, _WORDS_PER_BATCH // 8):
            if counts[chunk].any():
                hit_positions = np.repeat(positions[chunk], counts[chunk])
                pieces = expand_ranges(first_indices[chunk], counts[chunk])
                yield offsets.searchsorted(hit_positions, "right") - 1, self._items[
                    pieces
                ], hit_positions - self._starts[pieces]


class _MatchVerifier:
    """Verifies hits by computing the edit distance between each item and the window around its hit."""

    def __init__(self, items: pa.Table):
        words, self._offsets = flatten_list_array(items["words"].combine_chunks())
        self._words, self._sizes = words.view(np.uint64), np.diff(self._offsets)
        self._item_ids = items["item_id"].to_pylist()
        self._budgets = items["budget"].to_numpy()
        self._item_words = _HashPrefilter(
            extend_hashes(
                offsets_to_segment_ids(self._offsets).view(np.uint64), self._words
            )
        )

    def __call__(
        self, words: np.ndarray, offsets: np.ndarray, hit_batches: Iterable[tuple]
    ) -> dict[tuple, tuple]:
        """Return the best match within the edit budget for each (document, item) pair in ``hit_batches``."""
        best: dict[tuple, tuple] = {}
        for hits in hit_batches:
            for doc, item, start, stop in self._windows(words, offsets, *hits):
                pattern = self._words[self._offsets[item] : self._offsets[item + 1]]
                distance, end = find_best_match(
                    pattern.tolist(), words[start:stop].tolist()
                )
                if distance <= self._budgets[item]:
                    leak = (
                        self._item_ids[item],
                        distance,
                        len(pattern),
                        start + end - offsets[doc],
                    )
                    best[doc, item] = min(best.get((doc, item), leak), leak)
        return best

    def _windows(
        self,
        words: np.ndarray,
        offsets: np.ndarray,
        docs: np.ndarray,
        items: np.ndarray,
        aligned_starts: np.ndarray,
    ) -> Iterator:
        """Yield ``(doc, item, start, stop)`` for each merged hit window that shares enough words with its item."""
        starts = np.maximum(aligned_starts - self._budgets[items], offsets[docs])
        stops = np.minimum(
            aligned_starts + self._sizes[items] + self._budgets[items],
            offsets[docs + 1],
        )

        docs, items, starts, stops = np.stack([docs, items, starts, stops])[
            :, np.lexsort((stops, starts, items))
        ]
        is_new_window = np.append(
            True, (items[1:] != items[:-1]) | (starts[1:] >= stops[:-1])
        )
        merged = np.stack(
            [
                docs[is_new_window],
                items[is_new_window],
                starts[is_new_window],
                stops[np.roll(is_new_window, -1)],
            ]
        )

        for chunk in iter_bounded_slices(merged[3] - merged[2], _WORDS_PER_BATCH):
            _, items, starts, stops = windows = merged[:, chunk]
            lengths = stops - starts
            pair_hashes = extend_hashes(
                np.repeat(items, lengths).view(np.uint64),
                words[expand_ranges(starts, lengths)],
            )
            overlap_counts = sum_segments(
                self._item_words.passes(pair_hashes), lengths_to_offsets(lengths)
            )
            yield from windows[
                :, overlap_counts >= self._sizes[items] - self._budgets[items]
            ].T.tolist()
