"""Score toxicity by the density of weighted lexicon matches, and extend the lexicon from labelled documents."""

from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatbook.llm.arrays import (
    iter_bounded_slices,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from beatbook.llm.batches import (
    TextProcessor,
    iter_text_slices,
    make_temp_column_name,
    with_text_columns,
)
from beatbook.llm.lexicon import (
    ENGLISH_INSULTS,
    TextNormaliser,
    Lexicon,
    LexiconMatcher,
)
from beatbook.llm.steps import stored
from beatbook.llm.words import split_words, to_python_strings

TOXICITY_THRESHOLD = 0.3
MAX_EXAMPLES = 50_000
MAX_TERMS = 50_000

# Density is weight per this many words. Also added to word counts as smoothing, so one mild term can't flag a short text.
_UNIT_WORDS = 100
# Logistic intercept (log-odds of a text with no matches) and slope (log-odds per unit of density).
_CLEAN_LOG_ODDS, _STEEPNESS = -5.0, 10.0

_STEM_LENGTHS = (4, 5, 6, 7)
# Cap on a term's count per document, so that a repeated line alone cannot make it a candidate.
_USES_PER_DOCUMENT = 4
# Minimum toxic-to-clean frequency ratio and minimum log-likelihood ratio for a candidate term.
_MIN_LIFT = 3
_MIN_EVIDENCE = 7.0

# Number of (term, example) pairs held in memory while fitting. Larger inputs are batched, with identical results.
_PAIRS_AT_ONCE = 2**21
# Log-likelihood penalty per unit of weight. Keeps the lexicon sparse.
_L1_PENALTY = 3.0
_COORDINATE_DESCENT_PASSES = 10


def with_toxicity(
    docs: DataFrame,
    lexicon: Lexicon = ENGLISH_INSULTS,
    *,
    text: str = "text",
    output: str = "toxicity",
) -> DataFrame:
    """Add a ``toxicity`` struct with a ``score`` from 0 to 1, ``n_words`` and the sorted distinct matched ``terms``.

    The score is a logistic function of the density, which is ``100 * sum of weights / (100 + n_words)`` over all
    matches. Texts are scored without truncation or a shuffle. Null and empty texts get the minimum score, like any text
    with no matches. All rows are preserved, including duplicates, and an existing ``toxicity`` column is replaced.
    """
    lexicon_broadcast = docs.sparkSession.sparkContext.broadcast(
        (dict(lexicon.weights), lexicon.exceptions)
    )

    def make_processor() -> TextProcessor:
        weights, exceptions = lexicon_broadcast.value
        matcher = LexiconMatcher(weights, exceptions)

        def score_text(content: str) -> tuple:
            matches, n_words = matcher(content)
            return (
                _density_to_score(
                    sum(map(weights.get, matches)) * _density_per_match(n_words)
                ),
                n_words,
                sorted(set(matches)),
            )

        return lambda texts: {output: list(map(score_text, to_python_strings(texts)))}

    output_schema = (
        f"{output} struct<score: double, n_words: bigint, terms: array<string>>"
    )
    return with_text_columns(docs, text, output_schema, make_processor)


def drop_toxic(
    docs: DataFrame,
    lexicon: Lexicon = ENGLISH_INSULTS,
    *,
    text: str = "text",
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose :func:`with_toxicity` score is below ``threshold``."""
    temp_col = make_temp_column_name()
    return (
        with_toxicity(docs, lexicon, text=text, output=temp_col)
        .where(F.col(temp_col).score < threshold)
        .drop(temp_col)
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed: Lexicon = ENGLISH_INSULTS,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> Lexicon:
    """Extend ``seed`` with up to ``max_terms`` weighted words and stems, fitted on at most ``max_examples`` documents.

    The training examples are the labelled documents with the lowest key hashes. A term is a candidate if it is much
    more frequent in toxic examples. Near-duplicates of one toxic text make all of its rare words qualify, so weights
    are fitted jointly to maximise the label likelihood under :func:`with_toxicity`, and redundant terms get no weight.
    Fitting runs on the driver, reading the per-example counts of all candidates in bounded batches.

    Rows with a null key, label or text are ignored. Identical texts are deduplicated and treated as toxic if any of
    their labels is toxic. Returns ``seed`` if either class has no examples.
    """
    examples = stored(
        _sample_examples(docs, labels, key, text, label, max_examples), "examples"
    )
    class_bytes = dict(
        examples.groupBy("toxic").agg(F.sum(F.octet_length("text"))).collect()
    )
    if len(class_bytes) < 2:
        return seed
    terms = [
        row.term
        for row in _candidates(
            examples, class_bytes[True] / sum(class_bytes.values())
        ).take(max_terms)
    ]
    weights = _fit_weights(
        stored(_build_features(examples, terms, seed), "profiles"), len(terms)
    )
    return Lexicon(
        dict(Counter(seed.weights) + Counter(dict(zip(terms, weights, strict=True)))),
        seed.exceptions,
    )


def _density_to_score(density: float | np.ndarray) -> float | np.ndarray:
    return 1 / (1 + np.exp(-_CLEAN_LOG_ODDS - _STEEPNESS * density))


def _density_per_match(words: int | np.ndarray) -> float | np.ndarray:
    """Return the density contributed by one match of weight 1 in a text with the given word count."""
    return _UNIT_WORDS / (_UNIT_WORDS + words)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, limit: int
) -> DataFrame:
    texts = docs.select(
        F.col(key).alias("key"), F.col(text).cast("string").alias("text")
    )
    doc_labels = labels.select(
        F.col(key).alias("key"), F.col(label).cast("boolean").alias("toxic")
    ).dropna()
    doc_labels = (
        doc_labels.groupBy("key")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts.select("key").distinct(), "key")
    )
    sample = doc_labels.orderBy(F.xxhash64("key"), "key").limit(limit)
    return (
        texts.where("text != ''")
        .join(F.broadcast(sample), "key")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )


def _candidates(examples: DataFrame, toxic_fraction: float) -> DataFrame:
    """Return the candidate terms, ordered by descending log-likelihood ratio and then shortest first."""

    def log_likelihood_ratio(observed: Column, fraction: float) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed / (fraction * (n_toxic + n_clean)))
        ).otherwise(0.0)

    n_toxic, n_clean = F.sum("toxic"), F.sum("clean")
    term_counts = examples.mapInArrow(
        _count_terms, "term string, toxic bigint, clean bigint"
    )
    terms = term_counts.groupBy("term").agg(
        (n_toxic / toxic_fraction >= _MIN_LIFT * n_clean / (1 - toxic_fraction)).alias(
            "lifted"
        ),
        (
            log_likelihood_ratio(n_toxic, toxic_fraction)
            + log_likelihood_ratio(n_clean, 1 - toxic_fraction)
        ).alias("evidence"),
    )
    return terms.where(f"lifted AND evidence >= {_MIN_EVIDENCE}").orderBy(
        F.desc("evidence"), F.length("term"), "term"
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count word and stem occurrences in the toxic and clean texts of each slice, capped per document."""
    normalise = TextNormaliser()
    for batch in batches:
        for row_slice, texts in iter_text_slices(batch["text"]):
            is_toxic = batch["toxic"][row_slice].to_numpy(zero_copy_only=False)
            words, offsets = split_words(
                pa.array(map(normalise, to_python_strings(texts)), pa.string())
            )
            words, doc_indices = words.dictionary_encode(), offsets_to_segment_ids(
                offsets
            )
            for forms in (
                words.dictionary,
                *(_extract_stems(words.dictionary, length) for length in _STEM_LENGTHS),
            ):
                terms = forms.dictionary_encode()
                term_ids = (
                    terms.indices.fill_null(-1)
                    .to_numpy()
                    .astype(np.int64)[words.indices.to_numpy()]
                )
                pairs, counts = np.unique(
                    (term_ids * len(is_toxic) + doc_indices)[term_ids >= 0],
                    return_counts=True,
                )
                pair_terms, pair_docs = np.divmod(pairs, len(is_toxic))
                capped_counts = counts.clip(max=_USES_PER_DOCUMENT)
                yield pa.record_batch(
                    {
                        "term": terms.dictionary,
                        "toxic": np.bincount(
                            pair_terms, capped_counts * is_toxic[pair_docs]
                        ).astype(np.int64),
                        "clean": np.bincount(
                            pair_terms, capped_counts * ~is_toxic[pair_docs]
                        ).astype(np.int64),
                    }
                )


def _extract_stems(words: pa.StringArray, length: int) -> pa.StringArray:
    wildcard_stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, length), "*", ""
    )
    return pc.if_else(
        pc.greater_equal(pc.utf8_length(words), length), wildcard_stems, None
    )


def _build_features(examples: DataFrame, terms: list[str], seed: Lexicon) -> DataFrame:
    """Compute each example's density under the ``seed`` lexicon and the ids and densities of its matched ``terms``."""
    lexicon_broadcast = examples.sparkSession.sparkContext.broadcast(
        (terms, dict(seed.weights), seed.exceptions)
    )

    def make_processor() -> TextProcessor:
        candidates, weights, exceptions = lexicon_broadcast.value
        term_to_id = {term: term_id for term_id, term in enumerate(candidates)}
        matcher = LexiconMatcher(term_to_id | weights, exceptions)

        def extract_features(text: str) -> tuple:
            matches, n_words = matcher(text)
            counts = Counter(term_to_id[term] for term in matches if term in term_to_id)
            seed_density = sum(
                weights.get(term, 0) for term in matches
            ) * _density_per_match(n_words)
            return (
                seed_density,
                list(counts),
                [count * _density_per_match(n_words) for count in counts.values()],
            )

        return lambda texts: {
            "profile": list(map(extract_features, to_python_strings(texts)))
        }

    output_schema = (
        "profile struct<seed: double, terms: array<int>, densities: array<double>>"
    )
    features = with_text_columns(examples, "text", output_schema, make_processor)
    return features.select(F.xxhash64("text").alias("example"), "toxic", "profile.*")


def _make_term_reader(
    features: DataFrame, example_ids: np.ndarray, n_terms: int
) -> Callable[[], Iterator[tuple]]:
    """Return a function that yields, per term, its examples' indices in the sorted ``example_ids`` and its densities."""
    pairs = features.select(
        "example", F.inline(F.arrays_zip("terms", "densities"))
    ).toDF("example", "term", "density")
    doc_freqs = np.zeros(n_terms, np.int64)
    freq_table = pairs.groupBy("term").count().toArrow()
    doc_freqs[freq_table["term"].to_numpy()] = freq_table["count"].to_numpy()

    @lru_cache(maxsize=1)
    def load_batch(start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        rows = pairs.where(F.col("term").between(start, stop - 1)).toArrow()
        example_indices = example_ids.searchsorted(rows["example"].to_numpy())
        order = np.lexsort((example_indices, rows["term"].to_numpy()))
        return example_indices[order], rows["density"].to_numpy()[order]

    def read_terms() -> Iterator[tuple]:
        for term_slice in iter_bounded_slices(doc_freqs, _PAIRS_AT_ONCE):
            example_indices, densities = load_batch(term_slice.start, term_slice.stop)
            for start, stop in pairwise(lengths_to_offsets(doc_freqs[term_slice])):
                yield example_indices[start:stop], densities[start:stop]

    return read_terms


def _fit_weights(features: DataFrame, n_terms: int) -> list[float]:
    """Fit an L1-regularised logistic regression by coordinate descent, with weights bounded between 0 and 1."""
    examples = features.select("example", "toxic", "seed").toArrow().sort_by("example")
    read_terms = _make_term_reader(features, examples["example"].to_numpy(), n_terms)
    is_toxic = examples["toxic"].to_numpy()
    densities = examples["seed"].to_numpy().copy()
    weights = [0.0] * n_terms

    for _ in range(_COORDINATE_DESCENT_PASSES):
        for term_id, (indices, term_density) in enumerate(read_terms()):
            base_density = densities[indices] - weights[term_id] * term_density
            weight = 0.0
            step = 0.5
            # The log-likelihood gradient decreases with the weight, so bisect to find where it equals the L1 penalty.
            while step > 0.005:
                if (
                    _STEEPNESS
                    * term_density
                    @ (
                        is_toxic[indices]
                        - _density_to_score(
                            base_density + (weight + step) * term_density
                        )
                    )
                    > _L1_PENALTY
                ):
                    weight += step
                step /= 2
            weights[term_id], densities[indices] = (
                weight,
                base_density + weight * term_density,
            )
    return weights
