"""Queries that run each corpus operator over the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook.llm import (
    personal_data,
    secret_scan,
    spans,
    token_files,
    toxicity,
    vector_search,
)
from beatbook.llm.corpus import (
    LABEL_FOLDS,
    TEXT_FOLDS,
    held_out,
    read_table,
    read_training_labels,
)
from beatbook.llm.decontamination import with_leaks
from beatbook.llm.language_model import score_corpus
from beatbook.llm.near_duplicates import find_near_duplicate_groups
from beatbook.llm.piece_codec import encode_pieces
from beatbook.llm.token_counts import with_token_counts
from beatbook.sources.scratch import new_scratch_path

VECTOR_SCALE = 1024
QUERY_STRIDE = 100
NUM_NEIGHBORS = 10


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to plane-shuffled token files, then read back each one's offset, length and checksum."""
    output_dir = new_scratch_path(spark, "token-files")
    token_files.write_tokens(read_table(spark, data_dir, "documents"), output_dir)
    tokens_df = token_files.read_documents(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained on 75% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = toxicity.with_toxicity(
        docs, toxicity.learn_lexicon(docs, read_training_labels(spark, data_dir))
    )
    predicted = (
        (F.col("toxicity.score") >= toxicity.TOXICITY_THRESHOLD)
        .cast("int")
        .alias("predicted")
    )
    return scored_df.select(
        "doc_id", held_out(LABEL_FOLDS).alias("held_out"), "toxicity.score", predicted
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document, allowing edits to up to 25% of an item's words."""
    leaks_df = with_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return leaks_df.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("bigint").alias("n_items"),
        F.array_min("leaks.distance").alias("min_distance"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability with an interpolated trigram model trained on 6/7 of the documents."""
    corpus = score_corpus(
        read_table(spark, data_dir, "documents"), ~held_out(TEXT_FOLDS)
    )
    return corpus.scores.select(
        "doc_id",
        (~F.col("trains")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(corpus.training.tokens).cast("bigint").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan documents for credentials, treating each document as a repository and its source as the owner."""
    docs = read_table(spark, data_dir, "documents")
    scanned_df = secret_scan.with_secrets(
        docs, repository="doc_id", owner="source", keep=["doc_id"]
    )
    verdict_counts = [
        _count("secrets", "verdict", verdict)
        for verdict in ("live", "copied", "placeholder")
    ]
    return scanned_df.select(
        "doc_id",
        *_summarize_spans("secrets", secret_scan.SECRET_RULES),
        *verdict_counts,
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbors of every 100th embedding by inner product, using fixed-point arithmetic."""
    is_finite = F.forall("embedding", lambda component: F.abs(component) < float("inf"))
    quantized = F.transform(
        "embedding", lambda component: F.floor(component.cast("double") * VECTOR_SCALE)
    )
    vectors_df = (
        read_table(spark, data_dir, "embeddings")
        .where(is_finite)
        .select("vec_id", quantized.alias("vector"))
    )
    queries_df = vectors_df.where(F.col("vec_id") % QUERY_STRIDE == 0)
    return vector_search.search(
        vector_search.build_index(vectors_df), queries_df, NUM_NEIGHBORS
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the SentencePiece tokens in each document."""
    return with_token_counts(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_tokens"
    )


def sentencepiece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether they decode to the original text."""
    encoded_df = encode_pieces(
        read_table(spark, data_dir, "documents"), check_round_trip=True
    )
    return encoded_df.select("doc_id", "n_tokens", "ids", "round_trip")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using Jaccard similarity >= 0.75 on five-word shingles."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for PII: addresses and card, phone and account numbers."""
    scanned_df = personal_data.with_personal_data(
        read_table(spark, data_dir, "documents")
    )
    top_score = F.array_max("personal_data.score").alias("top_score")
    return scanned_df.select(
        "doc_id", *_summarize_spans("personal_data", personal_data.PII_RULES), top_score
    )


def _count(findings_col: str, field: str, value: str) -> Column:
    return (
        F.size(F.filter(findings_col, lambda finding: finding[field] == value))
        .cast("bigint")
        .alias(f"n_{value}")
    )


def _summarize_spans(findings_col: str, rules: tuple) -> list[Column]:
    """Build columns for the span count per core rule, a digest of the core spans, and the list of all spans."""
    counts = [_count(findings_col, "kind", rule.name) for rule in rules if rule.core]
    core_spans = spans.format_spans(
        F.filter(findings_col, lambda finding: finding.core)
    )
    return [
        *counts,
        F.sha2(core_spans, 256).alias("base_sha256"),
        spans.format_spans(F.col(findings_col)).alias("spans"),
    ]
