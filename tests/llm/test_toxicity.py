"""Tests for toxicity scoring and lexicon learning. The insults and obfuscated spellings are synthetic test data."""

import math
import random

import pytest

from beatbook.llm import queries, toxicity
from beatbook.llm.lexicon import (
    ENGLISH_INSULTS,
    TextNormaliser,
    Lexicon,
    LexiconMatcher,
)
from beatbook.llm.toxicity import drop_toxic, learn_lexicon, with_toxicity
from tests.compare import collect_dicts
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    column,
    create_documents_df,
    generate_words,
    read_sample_table,
    write_corpus,
)


@pytest.mark.parametrize(
    ("disguised", "plain"),
    [
        ("1D10T", "idiot"),
        ("$tup!d", "stupid"),
        ("10s3r", "loser"),
        ("m\N{CYRILLIC SMALL LETTER O}r\N{GREEK SMALL LETTER OMICRON}n", "moron"),
        ("ｓｃｕｍ", "scum"),
        ("ìd\N{ZERO WIDTH SPACE}ïöt", "idiot"),
        ("idiot!!! $$$", "idiot"),
        ("idiot!You", "idiot you"),
        ("room 455", "room"),
    ],
)
def test_normalises_obfuscated_spellings(disguised, plain):
    assert TextNormaliser()(disguised) == TextNormaliser()(plain)


def test_terms_match_whole_words_outside_exception_phrases():
    matcher = LexiconMatcher(
        ["ass", "trash", "idiot*", "idiots", "shut up"], ["the trash", "trash can"]
    )
    text = "Class, assess the trash and a trash can. Trash! Idiotic idiots, shut  up"
    assert matcher(text) == (["trash", "idiot*", "idiot*", "idiots", "shut up"], 13)
    assert LexiconMatcher([])("anything") == ([], 1)


def test_score_decreases_with_length_and_long_texts_are_not_truncated(spark):
    texts = ["you 1d10t", "word " * 300 + "idiot", "word " * 500_000 + "idiot"]
    actual = column(with_toxicity(create_documents_df(spark, texts)), "toxicity")
    expected = [
        1 / (1 + math.exp(5 - 700 / (100 + num_words)))
        for num_words in (2, 301, 500_001)
    ]
    assert [row["score"] for row in actual] == pytest.approx(expected)
    assert [row["terms"] for row in actual] == [["idiot*"]] * 3


def test_edge_case_texts_are_non_toxic_and_filter_preserves_conflicting_columns(spark):
    texts = [*EDGE_CASE_TEXTS, "moron", "moron"]
    docs_df = create_documents_df(spark, texts, toxicity=texts, score=texts)
    scores = [row["score"] for row in column(with_toxicity(docs_df), "toxicity")]
    assert scores[:-2] == pytest.approx([1 / (1 + math.exp(5))] * len(EDGE_CASE_TEXTS))
    assert collect_dicts(drop_toxic(docs_df)) == collect_dicts(docs_df)[:-2]


def test_learns_new_stems_and_ignores_rare_words_in_near_duplicates(spark):
    rng = random.Random(0)
    duplicated_words = ["quartz", "velvet", "pepper", "tundra"]
    clean = [generate_words(rng, 60, 200) for _ in range(400)]
    stems = ("zorg", "xxub", "yrrk") * 15
    toxic = [
        generate_words(rng, 60, 200)
        + [stem + suffix for suffix in rng.choices("aeouy", k=4)]
        for stem in stems
    ]
    toxic += [
        toxic[0] + duplicated_words + generate_words(rng, 1, 200) for _ in range(20)
    ]
    docs_df = create_documents_df(
        spark, [" ".join(words) for words in clean + toxic] + [None]
    )
    labels = [
        (doc_id, int(doc_id >= len(clean))) for doc_id in range(len(clean + toxic) + 1)
    ] + [(None, 1), (0, None)]
    labels = spark.createDataFrame(labels * 2, "doc_id bigint, toxic int")

    matcher = LexiconMatcher(learn_lexicon(docs_df, labels, Lexicon({})).weights)
    assert matcher("Z0rgest xxubs yrrkish") == (["zorg*", "xxub*", "yrrk*"], 3)
    assert matcher(" ".join(duplicated_words + clean[0])) == ([], 64)
    assert learn_lexicon(docs_df, labels.where("toxic = 1")) == ENGLISH_INSULTS


@pytest.mark.parametrize(
    ("data", "least"), [("medium_data", 0.85), ("large_data", 0.95)]
)
def test_held_out_precision_and_recall_meet_threshold(request, spark, data, least):
    data_dir = request.getfixturevalue(data)
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_table(data_dir, "labels")
    }
    rows = [
        row
        for row in collect_dicts(
            queries.toxicity_scores(spark, data_dir).where("held_out")
        )
        if row["doc_id"] in labels
    ]
    true_positives = sum(row["predicted"] and labels[row["doc_id"]] for row in rows)
    assert true_positives >= least * sum(labels[row["doc_id"]] for row in rows)
    assert true_positives >= least * sum(row["predicted"] for row in rows)


def test_held_out_labels_do_not_leak_into_scores(spark, small_data, tmp_path):
    scores = collect_dicts(queries.toxicity_scores(spark, small_data))
    held_out_ids = {row["doc_id"] for row in scores if row["held_out"]}
    labels = [
        (row["doc_id"], row["toxic"] ^ (row["doc_id"] in held_out_ids))
        for row in read_sample_table(small_data, "labels")
    ]
    docs = [tuple(row.values()) for row in read_sample_table(small_data, "documents")]
    assert (
        collect_dicts(
            queries.toxicity_scores(
                spark, write_corpus(tmp_path, documents=docs, labels=labels)
            )
        )
        == scores
    )


def create_confounded_examples(spark):
    """Create documents and labels where the insult ``zog`` co-occurs with 100 stronger candidates also in clean texts."""
    rng = random.Random(2)
    confounders = " ".join(
        first + second for first in "bcdfghjkmn" for second in "pqrstuvwxy"
    )
    toxic = [
        f"{confounders} zog " * 4 + "zog " * 20 + " ".join(generate_words(rng, 3))
        for _ in range(30)
    ]
    toxic += [
        f"{confounders} " * 4 + "scum " * 20 + " ".join(generate_words(rng, 3))
        for _ in range(90)
    ]
    clean = [f"{confounders} " + " ".join(generate_words(rng, 3)) for _ in range(60)]
    clean += [" ".join(generate_words(rng, 400, 200)) for _ in range(400)]
    labels = [
        (doc_id, int(doc_id < len(toxic))) for doc_id in range(len(toxic + clean))
    ]
    return create_documents_df(spark, toxic + clean), spark.createDataFrame(
        labels, "doc_id bigint, toxic int"
    )


def test_learns_term_despite_stronger_cooccurring_candidates(spark):
    assert learn_lexicon(*create_confounded_examples(spark)).weights.get("zog", 0) > 0


def test_batched_fit_matches_unbatched_fit(spark, monkeypatch):
    unbatched_lexicon = learn_lexicon(*create_confounded_examples(spark))
    monkeypatch.setattr(toxicity, "_PAIRS_AT_ONCE", 10_000)
    assert learn_lexicon(*create_confounded_examples(spark)) == unbatched_lexicon


def test_returns_seed_lexicon_when_there_are_no_candidates(spark):
    labels_df = spark.createDataFrame([(0, 0), (1, 1)], "doc_id bigint, toxic int")
    assert (
        learn_lexicon(create_documents_df(spark, ["one", "two"]), labels_df)
        == ENGLISH_INSULTS
    )
