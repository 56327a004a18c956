"""Score documents with an n-gram language model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability interpolates a uniform distribution with the maximum-likelihood estimates of every order. The
weights depend on the token's context bucket: the longest context seen in training and the log2 of its count. They are
fitted by expectation-maximisation (EM) on held-out counts, leaving out one training document at a time.

The counts grow with the corpus, so they stay distributed. The corpus is stored as blocks of tokens. For each order,
every block emits the training counts of its distinct n-grams, and :mod:`beatbook.llm.tallies` returns their global
totals. Each n-gram is shuffled once per block regardless of its frequency, which avoids hot keys.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatbook.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    sum_segments,
)
from beatbook.llm.batches import iter_text_slices
from beatbook.llm.planes import PlaneCodec
from beatbook.llm.steps import PACKED_WRITE_OPTIONS, get_shuffle_partitions, stored
from beatbook.llm.tallies import (
    FAN_OUT,
    REQUEST_SCHEMA,
    ShuffleStage,
    resolve_count_requests,
    plan_shuffle_stages,
    unpack_totals,
)
from beatbook.llm.words import dictionary_encode_words, extend_hashes, split_words

ORDER = 3
BLOCK_BYTES = 4 * 2**20
NGRAMS_PER_RANGE = 1_000_000

# Arbitrary hashes for the start-of-document and end-of-document tokens.
_START = np.uint64(0x243F6A8885A308D3)
_END = np.uint64(0x13198A2E03707344)
# Maximum number of log2 bins for counts and probabilities.
_LEVELS = 64
_MAX_ORDER = 8
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-7

_BLOCK_SCHEMA = (
    "doc_ids array<bigint>, trains array<boolean>, lengths array<bigint>, hashes binary, codes array<binary>, "
    "tokens bigint, train_tokens bigint, train_docs bigint"
)


@dataclass(frozen=True)
class TrainingStats:
    """The number of ``docs``, ``tokens`` and ``distinct`` tokens in the training set."""

    docs: int
    tokens: int
    distinct: int


@dataclass(frozen=True)
class ScoredCorpus:
    """Per-document ``scores``, with the training statistics and fitted interpolation weights.

    ``weights[n, level]`` holds the weights of the uniform distribution and of each order from 1 up, where ``n`` is the
    highest order whose context was seen in training, about ``2 ** level`` times.
    """

    scores: DataFrame
    training: TrainingStats
    weights: np.ndarray


def score_corpus(
    docs: DataFrame,
    is_train: Column,
    *,
    order: int = ORDER,
    key: str = "doc_id",
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
    range_ngrams: int = NGRAMS_PER_RANGE,
    fan_out: int = FAN_OUT,
) -> ScoredCorpus:
    """Train a model on the ``docs`` where ``is_train`` is true, and score every document with it.

    Texts are split on ASCII whitespace, with A-Z lower-cased and an end token appended. N-grams are identified by
    64-bit hashes and are never pruned. Each row of the scores has ``doc_id``, ``trains``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``unigram_score`` (log10 probability under an add-one unigram baseline), ``score``
    (log10 probability under the model) and ``perplexity``.

    Null and empty texts contain only the end token, and long texts are not truncated. A null ``is_train`` is treated
    as false. Duplicate rows and null keys are counted and scored normally, and other columns are ignored. Without
    training data every token maps to the unknown word, with probability 1. An empty input produces no scores.
    """
    if not 1 <= order <= _MAX_ORDER:
        raise ValueError(f"order must be from 1 to {_MAX_ORDER}")
    corpus = docs.select(
        F.col(key).cast("bigint").alias("doc_id"),
        F.coalesce(is_train, F.lit(False)).alias("trains"),
        F.col(text).cast("string").alias("text"),
    )
    blocks = corpus.mapInArrow(
        lambda batches: _pack_blocks(batches, block_bytes), _BLOCK_SCHEMA
    )
    blocks = stored(
        blocks.withColumn("block", F.monotonically_increasing_id()),
        "tokens",
        PACKED_WRITE_OPTIONS,
    )
    sizes = blocks.agg(
        F.sum("tokens"), F.sum("train_tokens"), F.sum("train_docs")
    ).first()
    num_tokens, num_train_tokens, num_train_docs = (size or 0 for size in sizes)

    stages = plan_shuffle_stages(
        max(
            math.ceil(num_tokens / range_ngrams),
            get_shuffle_partitions(docs.sparkSession),
        ),
        fan_out,
    )
    ngram_totals = _count_ngrams(blocks, 1, stages)
    stats = TrainingStats(
        num_train_docs,
        num_train_tokens,
        ngram_totals.agg(F.sum("distinct")).first()[0] or 0,
    )
    for n in range(order, 1, -1):
        ngram_totals = ngram_totals.unionByName(_count_ngrams(blocks, n, stages))

    cogrouped = blocks.groupBy("block").cogroup(ngram_totals.groupBy("asker"))
    cells = cogrouped.applyInArrow(
        lambda block, totals: _bin_held_out_estimates(
            _TokenBlock(block), totals, order, stats
        ),
        "bucket bigint, cell bigint, events bigint, estimates array<double>",
    )
    weights = _fit_interpolation_weights(cells, order)
    scores = cogrouped.applyInArrow(
        lambda block, totals: _score_block(_TokenBlock(block), totals, stats, weights),
        "doc_id bigint, trains boolean, n_tokens bigint, n_known bigint, unigram_score double, score double",
    )
    scores = scores.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )
    return ScoredCorpus(scores, stats, weights)


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    codec = PlaneCodec()
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"], block_bytes):
            words, offsets = split_words(pc.ascii_lower(texts))
            hashes, codes = dictionary_encode_words(words)
            lengths = np.diff(offsets) + 1
            is_train = batch["trains"][rows].to_numpy(zero_copy_only=False)
            block_offsets = np.array([0, len(texts)])
            yield pa.record_batch(
                {
                    "doc_ids": to_list_array(batch["doc_id"][rows], block_offsets),
                    "trains": to_list_array(is_train, block_offsets),
                    "lengths": to_list_array(lengths, block_offsets),
                    "hashes": [np.insert(hashes, 0, _END).tobytes()],
                    "codes": [codec.pack(np.insert(codes + 1, offsets[1:], 0))],
                    "tokens": [lengths.sum()],
                    "train_tokens": [lengths[is_train].sum()],
                    "train_docs": [is_train.sum()],
                }
            )


class _TokenBlock:
    """A stored block of complete documents, decoded to one hash per token."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        self.number = row["block"][0].as_py()
        self.doc_ids = row["doc_ids"][0].values
        self.trains = row["trains"][0].values.to_numpy(zero_copy_only=False)
        self.lengths = row["lengths"][0].values.to_numpy()
        self.offsets = lengths_to_offsets(self.lengths)
        self.token_trains = np.repeat(self.trains, self.lengths)
        codes = PlaneCodec().unpack(row["codes"][0].as_py(), np.int64)
        self._tokens = np.frombuffer(row["hashes"][0].as_py(), np.uint64)[codes]

    def before(self, values: np.ndarray, fill_value) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` for the first token of each document."""
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1]] = fill_value
        return shifted

    def ngrams(self) -> Iterator[np.ndarray]:
        """Yield the hashes of the n-grams ending at each token, for n = 1, 2, ..."""
        hashes = self._tokens
        while True:
            yield hashes
            hashes = extend_hashes(self.before(hashes, _START), self._tokens)

    def counts(
        self, totals: pa.Table, order: int, *, deleted: bool = False
    ) -> list[np.ndarray]:
        """Return the training count of each token's n-gram, per order; if ``deleted``, exclude its own document."""
        counts = []
        doc_indices = offsets_to_segment_ids(self.offsets)
        for n, hashes in enumerate(islice(self.ngrams(), order), 1):
            inverse = np.unique(hashes, return_inverse=True)[1]
            counts.append(
                unpack_totals(totals.filter(pc.equal(totals["order"], n)))[inverse]
            )
            if deleted:
                _, pair_indices, in_doc_counts = np.unique(
                    doc_indices * len(hashes) + inverse,
                    return_inverse=True,
                    return_counts=True,
                )
                counts[-1] -= in_doc_counts[pair_indices]
        return counts


def _count_ngrams(blocks: DataFrame, n: int, stages: list[ShuffleStage]) -> DataFrame:
    """Return the corpus-wide training counts of each block's distinct n-grams."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            _TokenBlock(batch.slice(row, 1))
            for batch in batches
            for row in range(batch.num_rows)
        ):
            hashes, inverse = np.unique(
                next(islice(block.ngrams(), n - 1, None)), return_inverse=True
            )
            counts = np.bincount(inverse[block.token_trains], minlength=len(hashes))
            yield stages[0].questions(block.number, hashes, counts)

    return resolve_count_requests(
        blocks.mapInArrow(build_requests, REQUEST_SCHEMA), stages[1:]
    ).withColumn("order", F.lit(n))


def _estimate_probabilities(
    block: _TokenBlock,
    counts: list[np.ndarray],
    num_docs: int,
    num_tokens: int | np.ndarray,
    vocab_size: int,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's context bucket and its uniform and per-order probabilities (0 for an unseen context)."""
    context_counts = [np.broadcast_to(num_tokens, len(counts[0]))] + [
        block.before(count, num_docs) for count in counts[:-1]
    ]
    buckets = np.where(context_counts[0] > 0, _LEVELS, 0)
    for n, context_count in enumerate(context_counts[1:], 2):
        buckets = np.where(
            context_count > 0, n * _LEVELS + np.frexp(context_count)[1] - 1, buckets
        )
    uniform = np.broadcast_to(1 / (vocab_size + 1), len(buckets))
    return buckets, [
        uniform,
        *(
            count / np.maximum(total, 1)
            for count, total in zip(counts, context_counts, strict=True)
        ),
    ]


def _bin_held_out_estimates(
    block: _TokenBlock, totals: pa.Table, order: int, stats: TrainingStats
) -> pa.Table:
    """Compute leave-one-document-out estimates for the training tokens and sum them in histogram cells.

    Within a cell, each order's estimate varies by less than a factor of two. This keeps the number of cells small and
    lets EM iterate without another pass over the corpus.
    """
    counts = block.counts(totals, order, deleted=True)
    num_other_tokens = np.repeat(stats.tokens - block.lengths, block.lengths)
    buckets, estimates = _estimate_probabilities(
        block, counts, stats.docs - 1, num_other_tokens, stats.distinct
    )
    cells, estimates = buckets[block.token_trains], [
        estimate[block.token_trains] for estimate in estimates
    ]
    for estimate in estimates[1:]:
        cells = cells * _LEVELS + np.where(estimate > 0, 2 - np.frexp(estimate)[1], 0)
    cells, inverse, event_counts = np.unique(
        cells, return_inverse=True, return_counts=True
    )
    sums = np.stack(
        [np.bincount(inverse, estimate) for estimate in estimates], axis=1
    ).astype(float)
    sums = to_list_array(sums.ravel(), np.arange(len(cells) + 1) * (order + 1))
    return pa.table(
        {
            "bucket": cells // _LEVELS**order,
            "cell": cells,
            "events": event_counts,
            "estimates": sums,
        }
    )


def _fit_interpolation_weights(cells: DataFrame, order: int) -> np.ndarray:
    """Fit the interpolation weights of each bucket. Buckets without held-out tokens get uniform weights."""

    def fit_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("cell")
        bucket_id = bucket["bucket"][0].as_py()
        event_counts = bucket["events"].to_numpy()
        sums = (
            bucket["estimates"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(event_counts), -1)
        )
        mixture = maximise_likelihood(
            sums[:, : bucket_id // _LEVELS + 1] / event_counts[:, None], event_counts
        )
        return pa.table({"bucket": [bucket_id], "weights": [mixture]})

    sums = F.array(*(F.sum(F.col("estimates")[i]) for i in range(order + 1)))
    merged = cells.groupBy("bucket", "cell").agg(
        F.sum("events").alias("events"), sums.alias("estimates")
    )
    fitted = merged.groupBy("bucket").applyInArrow(
        fit_bucket, "bucket bigint, weights array<double>"
    )

    order_mask = np.tri(order + 1)
    weights = np.repeat(
        (order_mask / order_mask.sum(axis=1, keepdims=True))[:, None], _LEVELS, axis=1
    )
    for bucket_id, mixture in stored(fitted, "weights").collect():
        weights[divmod(bucket_id, _LEVELS)][: len(mixture)] = mixture
    return weights


def maximise_likelihood(estimates: np.ndarray, event_counts: np.ndarray) -> np.ndarray:
    """Fit mixture weights for the columns of ``estimates`` by EM, weighting the rows by ``event_counts``.

    Add-one smoothing of the expected counts keeps every weight above 0.
    """
    num_components = estimates.shape[1]
    weights = np.full(num_components, 1 / num_components)
    for _ in range(_MAX_ITERATIONS):
        expected_counts = weights * ((event_counts / (estimates @ weights)) @ estimates)
        previous = weights
        weights = (expected_counts + 1) / (event_counts.sum() + num_components)
        if np.abs(weights - previous).max() < _TOLERANCE:
            break
    return weights


def _score_block(
    block: _TokenBlock, totals: pa.Table, stats: TrainingStats, weights: np.ndarray
) -> pa.Table:
    counts = block.counts(totals, len(weights) - 1)
    buckets, estimates = _estimate_probabilities(
        block, counts, stats.docs, stats.tokens, stats.distinct
    )
    order_weights = weights.reshape(-1, len(estimates)).T
    interpolated_probs = sum(
        weight[buckets] * estimate
        for weight, estimate in zip(order_weights, estimates, strict=True)
    )
    unigram_probs = (counts[0] + 1) / (stats.tokens + stats.distinct + 1)
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "trains": block.trains,
            "n_tokens": block.lengths,
            "n_known": sum_segments(counts[0] > 0, block.offsets),
            "unigram_score": np.add.reduceat(
                np.log10(unigram_probs), block.offsets[:-1]
            ),
            "score": np.add.reduceat(np.log10(interpolated_probs), block.offsets[:-1]),
        }
    )
