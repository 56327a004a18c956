"""End-to-end tests for the corpus queries and pipeline. The insults and the credential are synthetic."""

import inspect
import random

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from beatbook.concurrency import map_concurrently
from beatbook.llm import equivalent_sql, queries
from beatbook.llm.corpus import read_table
from beatbook.llm.piece_codec import decode_pieces
from beatbook.llm.steps import stored
from tests.compare import assert_same_table, collect_dicts, collect_tuples
from tests.llm.samples import SCHEMAS, generate_words, write_corpus

QUERIES = [
    function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
]


@pytest.fixture(scope="module")
def planted(tmp_path_factory) -> tuple[str, dict]:
    """Return a data directory with one test case per pipeline stage, and the expected output texts by ID."""
    rng = random.Random(0)
    story, other_text, benchmark_text, manual = (
        " ".join(generate_words(rng, size)) for size in (200, 100, 30, 50)
    )
    expected_texts = {
        1: story,
        5: f"{manual} password = '<SECRET>'",
        6: None,
        7: "",
        8: other_text,
    }
    texts = expected_texts | {
        0: story + " idiot" * 3,
        2: story.upper(),
        3: story + " the end",
        4: f"{other_text[:99]} {benchmark_text}",
        5: f"{manual} password = 'Vq83hd0Lp2'",
    }
    docs = [
        (doc_id, text, None, None, text and len(text) or None)
        for doc_id, text in [*texts.items(), (8, other_text)]
    ]
    vectors = [
        [1.0, -0.3],
        None,
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [None, 1.0],
        [1.0, -0.3],
        [],
        [0.5],
    ]
    embeddings = [(50 * i, vector) for i, vector in enumerate(vectors)]
    data_dir = tmp_path_factory.mktemp("planted")
    return (
        write_corpus(
            data_dir,
            documents=docs,
            benchmark=[(0, benchmark_text)],
            embeddings=embeddings,
        ),
        expected_texts,
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.nearest_embeddings, equivalent_sql.NEAREST_EMBEDDINGS_SQL),
        (
            queries.near_duplicate_components,
            equivalent_sql.NEAR_DUPLICATE_COMPONENTS_SQL,
        ),
    ],
    ids=["nearest_embeddings", "near_duplicate_components"],
)
def test_query_matches_equivalent_sql(spark, medium_data, planted, query, sql):
    for data_dir in (medium_data, planted[0]):
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
            assert_same_table(
                query(spark, data_dir).toArrow(), pa.table(connection.sql(sql))
            )


def test_empty_tables_return_empty_results(spark, tmp_path):
    data_dir = write_corpus(tmp_path)
    results = map_concurrently(
        spark,
        lambda query: collect_dicts(query(spark, data_dir)),
        [corpus_pipeline.run, *QUERIES],
    )
    assert results == [[]] * 11


def test_pipeline_applies_every_stage(spark, planted):
    data_dir, expected_texts = planted
    decoded_df = decode_pieces(corpus_pipeline.run(spark, data_dir)).select(
        "doc_id", "text", "round_trip"
    )
    assert sorted(collect_tuples(decoded_df)) == [
        (doc_id, text or "", True) for doc_id, text in sorted(expected_texts.items())
    ]


def test_stages_preserve_extra_columns_and_update_text_lengths(spark, planted):
    data_dir, expected_texts = planted
    extra_columns = [
        "toxicity",
        "score",
        "kept",
        "origin",
        "leaks",
        "secrets",
        "row",
        "doc",
        "count",
        "ids",
        "a.b",
    ]
    docs_df = read_table(spark, data_dir, "documents").withColumns(
        {name: F.lit(name) for name in extra_columns}
    )
    expected_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, data_dir), name)
        assert docs_df.dtypes == expected_dtypes
    expected = [
        (doc_id, text, None, None, text and len(text) or None, *extra_columns)
        for doc_id, text in sorted(expected_texts.items())
    ]
    assert sorted(collect_tuples(docs_df)) == expected
    assert corpus_pipeline.encode(spark, docs_df, data_dir).where(
        "round_trip"
    ).count() == len(expected_texts)
