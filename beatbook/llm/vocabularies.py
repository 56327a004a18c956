"""Locate tokenizer files and broadcast them to the executors."""

import os
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

from pyspark.sql import SparkSession

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"

MAX_FILE_BYTES = 64 * 2**20

Built = TypeVar("Built")


def read_tokenizer(path: str | None, default_name: str) -> bytes:
    """Read the tokenizer at ``path``, or ``default_name`` in ``$TOKENIZER_DIR``. Raise if too large to broadcast."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)
    if file.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(
            f"{file} is too large for a tokenizer: over {MAX_FILE_BYTES:,} bytes"
        )
    return file.read_bytes()


def cache_per_worker(
    spark: SparkSession, tokenizer_bytes: bytes, build: Callable[[bytes], Built]
) -> Callable[[], Built]:
    """Return a function that tasks call to get ``build(tokenizer_bytes)``, cached per Python worker.

    A Python worker reuses a broadcast value across the tasks of a job. The result is cached inside that value, so later
    tasks neither reload the tokenizer nor start with an empty word cache.
    """
    broadcast = spark.sparkContext.broadcast({"tokenizer": tokenizer_bytes})

    def get_or_build() -> Built:
        if "built" not in broadcast.value:
            broadcast.value["built"] = build(broadcast.value["tokenizer"])
        return broadcast.value["built"]

    return get_or_build
