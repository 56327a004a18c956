import random
from unittest.mock import Mock

import pytest

from beatbook.llm import decontamination, queries
from beatbook.llm.decontamination import find_best_match, drop_contaminated, with_leaks
from tests.compare import collect_dicts
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    column,
    create_documents_df,
    generate_words,
    read_sample_table,
)

# Synthetic benchmark question.
QUESTION = "Which river flows past the old Straße, and how many bridges cross it before the sea?"


def reference_best_match(pattern, text) -> tuple[int, int]:
    """Return the edit distance and end position of the best match, using standard dynamic programming."""
    distances = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, symbol in enumerate(text, 1):
        previous, distances = distances, [0]
        for row, pattern_symbol in enumerate(pattern):
            distances.append(
                min(
                    previous[row] + (pattern_symbol != symbol),
                    previous[row + 1] + 1,
                    distances[row] + 1,
                )
            )
        best = min(best, (distances[-1], end))
    return best


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = generate_words(
            rng, rng.randrange(2), 6
        )
    return words


def create_benchmark_df(spark, items: list[tuple]):
    return spark.createDataFrame(items, "item_id bigint, text string")


def test_bit_parallel_edit_distance_matches_reference():
    rng = random.Random(0)
    for _ in range(300):
        pattern = rng.choices("abc", k=rng.randint(1, 90))
        text = rng.choices("abc", k=rng.randrange(120))
        assert find_best_match(pattern, text) == reference_best_match(pattern, text)


@pytest.mark.parametrize("block_characters", [10**6, 400])
def test_finds_exactly_the_matches_within_edit_budget(spark, block_characters):
    rng = random.Random(1)
    items = [
        generate_words(rng, size, 6) for size in (4, 8, 9, 11, 12, 16, 23, 40, 70)
    ] + [["wb"] * 13, ["wb", "wc"] * 9]
    texts = [
        generate_words(rng, n % 15, 6)
        + apply_random_edits(rng, item, rng.randrange(len(item) * 3 // 4))
        + generate_words(rng, n % 9, 6)
        for n, item in enumerate(items * 25)
    ]
    expected = [
        [
            {
                "item_id": item_id,
                "distance": distance,
                "item_words": len(item),
                "end_word": end,
            }
            for item_id, item in enumerate(items)
            for distance, end in [reference_best_match(item, text)]
            if distance <= len(item) // 4
        ]
        for text in texts
    ]
    docs_df = create_documents_df(spark, list(map(" ".join, texts)))
    benchmark_df = create_benchmark_df(spark, list(enumerate(map(" ".join, items))))
    assert (
        column(
            with_leaks(docs_df, benchmark_df, block_characters=block_characters),
            "leaks",
        )
        == expected
    )


def test_detects_leaks_regardless_of_case_formatting_and_length(spark):
    obfuscated = (
        QUESTION.upper()
        .replace(" ", "!!\n ")
        .replace("RIVER", "ＲＩ\N{SOFT HYPHEN}VER")
    )
    texts = [
        obfuscated,
        "filler " * 400_000 + QUESTION,
        "前文東京は日本の首都ですか後文",
        QUESTION[:40],
        QUESTION[40:],
    ]
    leaks = column(
        with_leaks(
            create_documents_df(spark, texts),
            create_benchmark_df(spark, [(1, QUESTION), (2, "東京は日本の首都ですか")]),
        ),
        "leaks",
    )
    actual = [[(leak["item_id"], leak["distance"]) for leak in row] for row in leaks]
    assert actual == [[(1, 0)], [(1, 0)], [(2, 0)], [], []]


def test_handles_edge_case_documents_and_benchmark_items(spark):
    texts = [*EDGE_CASE_TEXTS, QUESTION, QUESTION]
    docs_df = create_documents_df(spark, texts, leaks=texts, item_id=texts)
    benchmark_df = create_benchmark_df(
        spark,
        [(1, None), (2, ""), (3, "?!"), (4, "one"), (None, QUESTION), (None, QUESTION)],
    )
    expected_leak = {"item_id": None, "distance": 0, "item_words": 16, "end_word": 16}
    assert (
        column(with_leaks(docs_df, benchmark_df), "leaks")
        == [[]] * len(EDGE_CASE_TEXTS) + [[expected_leak]] * 2
    )
    assert (
        collect_dicts(drop_contaminated(docs_df, benchmark_df))
        == collect_dicts(docs_df)[:-2]
    )
    assert collect_dicts(
        drop_contaminated(docs_df, benchmark_df.where("item_id > 0"))
    ) == collect_dicts(docs_df)
    assert collect_dicts(
        drop_contaminated(docs_df, benchmark_df.limit(0))
    ) == collect_dicts(docs_df)


def test_query_flags_documents_containing_benchmark_items(spark, medium_data):
    items = [
        row["text"].casefold() for row in read_sample_table(medium_data, "benchmark")
    ]
    docs = read_sample_table(medium_data, "documents")
    exact_match_ids = {
        doc["doc_id"]
        for doc in docs
        if any(item in doc["text"].casefold() for item in items)
    }
    flagged_ids = {
        row["doc_id"]
        for row in collect_dicts(queries.benchmark_leaks(spark, medium_data))
        if row["contaminated"]
    }
    assert exact_match_ids and exact_match_ids <= flagged_ids
    assert len(flagged_ids) <= 1.2 * len(exact_match_ids)


@pytest.mark.parametrize(
    ("error_rate", "budgets"), [(0.25, {4: 1, 8: 2, 9: 2}), (0.5, {4: 2, 8: 4, 9: 4})]
)
def test_short_items_allow_full_edit_budget(spark, error_rate, budgets):
    items = {size: [f"item{size}word{i}" for i in range(size)] for size in budgets}
    cases = [
        (size, budget + extra_edits)
        for size, budget in budgets.items()
        for extra_edits in (0, 1)
    ]
    docs_df = create_documents_df(
        spark,
        [
            " ".join(["other"] * num_edits + items[size][num_edits:])
            for size, num_edits in cases
        ],
    )
    benchmark_df = create_benchmark_df(
        spark, [(size, " ".join(words)) for size, words in items.items()]
    )
    leaks = column(with_leaks(docs_df, benchmark_df, error_rate=error_rate), "leaks")
    actual = [[(leak["item_id"], leak["distance"]) for leak in row] for row in leaks]
    assert actual == [
        [(size, num_edits)] * (num_edits <= budgets[size]) for size, num_edits in cases
    ]


def test_materialisation_count_is_independent_of_block_count(spark, monkeypatch):
    stored_spy = Mock(wraps=decontamination.stored)
    call_counts = []
    monkeypatch.setattr(decontamination, "stored", stored_spy)
    for num_items in (2, 5):
        stored_spy.reset_mock()
        benchmark_df = create_benchmark_df(
            spark, list(enumerate([QUESTION] * num_items))
        )
        leaks = column(
            with_leaks(
                create_documents_df(spark, [QUESTION]), benchmark_df, block_characters=1
            ),
            "leaks",
        )
        assert [leak["item_id"] for leak in leaks[0]] == list(range(num_items))
        call_counts.append(stored_spy.call_count)
    assert call_counts[0] == call_counts[1]


def test_join_and_broadcast_strategies_find_same_leaks(spark, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    texts = [
        *EDGE_CASE_TEXTS,
        QUESTION,
        QUESTION,
        "filler " * 400_000 + QUESTION.replace("old", "new"),
    ]
    docs_df = create_documents_df(spark, texts, leaks=texts, row=texts, item=texts)
    edge_case_items = [
        (None, QUESTION),
        (None, QUESTION),
        (1, QUESTION),
        (1, QUESTION[6:]),
        (2, None),
        (3, "long text " * 3),
    ]
    benchmark_df = create_benchmark_df(spark, edge_case_items)
    joined_df = with_leaks(docs_df, benchmark_df, block_characters=1)
    broadcast_df = with_leaks(docs_df, benchmark_df)
    assert joined_df.columns == broadcast_df.columns
    assert column(joined_df, "leaks") == column(broadcast_df, "leaks")
    assert column(joined_df, "row") == texts
