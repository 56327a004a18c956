import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from beatbook.llm import queries
from beatbook.llm.language_model import maximise_likelihood, score_corpus
from tests.compare import collect_dicts
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    read_sample_table,
)


def extract_ngrams(text: str | None, order: int) -> list[tuple]:
    """Return the n-grams of length ``order`` in ``text``, padded with start and end markers."""
    padded = ["start"] * (order - 1) + (text or "").encode().lower().split() + ["end"]
    return list(zip(*(padded[offset:] for offset in range(order)), strict=False))


class PlainModel:
    """Reference n-gram model that stores counts in dictionaries."""

    def __init__(self, texts: list, order: int):
        ngrams = [ngram for text in texts for ngram in extract_ngrams(text, order)]
        self.order = order
        self.ngrams = Counter(
            ngram[-n:] for ngram in ngrams for n in range(1, order + 1)
        )
        self.contexts = Counter(
            ngram[-n:-1] for ngram in ngrams for n in range(1, order + 1)
        )
        self.distinct = sum(len(ngram) == 1 for ngram in self.ngrams)

    def estimates(
        self, ngram: tuple, held_out_model: "PlainModel"
    ) -> tuple[tuple, list[float]]:
        bucket = (0, 0)
        estimates = [1 / (self.distinct + 1)]
        for n in range(1, self.order + 1):
            if (
                context_count := self.contexts[ngram[-n:-1]]
                - held_out_model.contexts[ngram[-n:-1]]
            ):
                bucket = n, context_count.bit_length() - 1 if n > 1 else 0
                estimates.append(
                    (self.ngrams[ngram[-n:]] - held_out_model.ngrams[ngram[-n:]])
                    / context_count
                )
        return bucket, estimates


def generate_phrase_texts(seed: int, count: int) -> list[str]:
    """Generate texts from recurring phrases so that longer contexts are predictive."""
    rng = random.Random(seed)
    phrases = [" ".join(generate_words(rng, 4, 60)) for _ in range(80)]
    return [
        " ".join(
            rng.choices(phrases, k=rng.randrange(12)) + generate_words(rng, 2, 900)
        )
        for _ in range(count)
    ]


@pytest.mark.parametrize(("order", "fan_out"), [(1, 2), (3, 4), (3, 1024), (4, 1024)])
def test_scores_and_weights_match_reference_model(spark, order, fan_out):
    texts = generate_phrase_texts(0, 150) + EDGE_CASE_TEXTS * 2
    train_flags = [None if i == 5 else i % 4 > 0 for i in range(len(texts))]
    docs_df = create_documents_df(
        spark, texts, learn=train_flags, score=texts, block=texts
    )
    corpus = score_corpus(
        docs_df,
        F.col("learn"),
        order=order,
        block_bytes=2_000,
        range_ngrams=500,
        fan_out=fan_out,
    )
    train_texts = [
        text for text, is_train in zip(texts, train_flags, strict=True) if is_train
    ]
    model = PlainModel(train_texts, order)
    empty_model = PlainModel([], order)

    rows = collect_dicts(corpus.scores)
    assert sorted(row["doc_id"] for row in rows) == list(range(len(texts)))
    for row in rows:
        ngrams = extract_ngrams(texts[row["doc_id"]], order)
        counts = [model.ngrams[ngram[-1:]] for ngram in ngrams]
        ngram_estimates = [model.estimates(ngram, empty_model) for ngram in ngrams]
        laplace_probs = [
            (count + 1) / (model.contexts[()] + model.distinct + 1) for count in counts
        ]
        assert (row["n_tokens"], row["n_known"]) == (
            len(ngrams),
            sum(map(bool, counts)),
        )
        assert row["unigram_score"] == pytest.approx(
            sum(map(math.log10, laplace_probs))
        )
        assert row["score"] == pytest.approx(
            sum(
                math.log10(corpus.weights[bucket][: len(p)] @ p)
                for bucket, p in ngram_estimates
            )
        )

    held_out_estimates = defaultdict(list)
    for text in train_texts:
        held_out_model = PlainModel([text], order)
        for bucket, estimates in (
            model.estimates(ngram, held_out_model)
            for ngram in extract_ngrams(text, order)
        ):
            held_out_estimates[bucket].append(estimates)
    for bucket, estimates in held_out_estimates.items():
        expected_weights = maximise_likelihood(
            np.array(estimates), np.ones(len(estimates))
        )
        assert corpus.weights[bucket][: len(expected_weights)] == pytest.approx(
            expected_weights, abs=0.05
        )
        assert corpus.weights[bucket][: len(expected_weights)].sum() == pytest.approx(1)


def test_expectation_maximisation_recovers_a_known_mixture():
    component_probs = np.array([[0.7, 0.1], [0.2, 0.1], [0.1, 0.8]])
    assert maximise_likelihood(
        component_probs, 1e6 * component_probs @ [0.3, 0.7]
    ) == pytest.approx([0.3, 0.7], abs=1e-4)


def test_scores_null_and_duplicate_keys_without_training_data(spark):
    scores = collect_dicts(
        score_corpus(
            create_documents_df(spark, ["a b", "a b", None], [1, 1, None]), F.lit(False)
        ).scores
    )
    actual = sorted((row["n_tokens"], row["n_known"], row["score"]) for row in scores)
    assert actual == [(1, 0, 0), (3, 0, 0), (3, 0, 0)]


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, medium_data):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_sample_table(medium_data, "documents")
    }
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    rows = [
        row
        for row in collect_dicts(queries.language_model_scores(spark, medium_data))
        if row["held_out"]
    ]
    assert {row["doc_id"] for row in rows} == held_out_ids
    assert rows[0]["train_tokens"] == sum(
        len(extract_ngrams(texts[doc_id], 1)) for doc_id in texts.keys() - held_out_ids
    )
    assert (
        0.95 * sum(row["base_score"] for row in rows)
        < sum(row["score"] for row in rows)
        < 0
    )
