"""Convert raw documents to token ids for training: filter, deduplicate, decontaminate, redact and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is a data folder as described in ``beatbook.llm.corpus``,
and processes the full output of the previous stage. All but the last preserve their input columns, including any extra
ones. Documents with null or empty text pass every stage and get no token ids. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook.llm.batches import make_temp_column_name
from beatbook.llm.corpus import read_table, read_training_labels
from beatbook.llm.decontamination import drop_contaminated
from beatbook.llm.near_duplicates import drop_near_duplicates
from beatbook.llm.piece_codec import encode_pieces
from beatbook.llm.secret_scan import redact_secrets
from beatbook.llm.steps import stored
from beatbook.llm.toxicity import drop_toxic, learn_lexicon


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic by a lexicon learned from the training labels."""
    return drop_toxic(docs, learn_lexicon(docs, read_training_labels(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, including repeated rows, keeping the smallest document id in each cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or edited."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_live_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials that appear in only a few sources, and recompute ``n_chars`` where the text changed."""
    hash_col = make_temp_column_name()
    redacted_df = redact_secrets(
        docs.withColumn(hash_col, F.xxhash64("text")),
        repository="doc_id",
        owner="source",
    )
    n_chars = F.when(F.col(hash_col) == F.xxhash64("text"), F.col("n_chars")).otherwise(
        F.length("text")
    )
    return redacted_df.withColumn("n_chars", n_chars).drop(hash_col)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece ids, and record whether decoding them restores it."""
    encoded_df = encode_pieces(docs, check_round_trip=True)
    return encoded_df.select(
        "doc_id", "lang", "source", "n_tokens", "ids", "round_trip"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", redact_live_secrets),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply :data:`STAGES` to the documents, materializing each result as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
