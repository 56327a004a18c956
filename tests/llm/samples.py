"""Small test corpora and helpers. All texts in this module are synthetic."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "one",
    "  Two   spaces,\ttabs\r\nand\n\n lines  \n",
    "It's we'll they're 'quoted' 12345 3.14 a_b --- ==== ....",
    "no\N{NO-BREAK SPACE} break \N{EM SPACE}wide \N{IDEOGRAPHIC SPACE} \x85 end \x1c x",
    "Ünïcödé ÉCOLE straße ﬁne Ελληνικά русский 日本語のテキスト 한국어 🙂🙂 𝔘𝔫𝔦 \U0010ffff",
    "nul\x00byte \N{BYTE ORDER MARK}mark",
    "special <|endoftext|> strings\n <|endoftext|><s> </s> <unk> <0x41>",
    "a" * 700,
    " " * 70 + "x" + " " * 37,
    "long text. " * 3_000,
]

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}


def create_documents_df(
    spark: SparkSession, texts: list, ids: list | None = None, **columns: list
) -> DataFrame:
    """Create a DataFrame of ``texts`` coalesced to three partitions, numbered from 0 unless ``ids`` is given."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": pa.array(texts, pa.string()), **columns})
    ).coalesce(3)


def column(df: DataFrame, name: str) -> list:
    """Collect the values of one column, ordered by ``doc_id``."""
    return df.toArrow().sort_by("doc_id")[name].to_pylist()


def generate_words(
    rng: random.Random, num_words: int, vocab_size: int = 5_000
) -> list[str]:
    """Sample alphabetic words uniformly from a synthetic vocabulary."""
    digits_to_letters = str.maketrans("0123456789", "bcdfghjkmn")
    return [
        f"w{rng.randrange(vocab_size)}".translate(digits_to_letters)
        for _ in range(num_words)
    ]


def generate_random_strings(
    seed: int, parts: list[str], count: int, max_parts: int
) -> list[str]:
    """Generate ``count`` strings, each joining fewer than ``max_parts`` random elements of ``parts``."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(parts, k=rng.randrange(max_parts))) for _ in range(count)
    ]


def read_sample_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_sample_texts(data_dir: str) -> list[str]:
    return [row["text"] for row in read_sample_table(data_dir, "documents")]


def get_tokenizer_path(name: str) -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to run the tests on public tokenizers")
    return Path(os.environ["TOKENIZER_DIR"], name)


def write_corpus(data_dir: Path, **tables: list[tuple]) -> str:
    """Write the corpus tables to ``data_dir`` as Parquet and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)
