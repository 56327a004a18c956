"""Readers for the corpus tables, each stored at ``<folder>/<name>.parquet``.

``documents``
    ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
``labels``
    ``doc_id`` and ``toxic`` (0 or 1), for a subset of the documents
``benchmark``
    ``item_id`` and ``text`` of the test items that must be excluded from training
``embeddings``
    ``vec_id`` and ``embedding``, a numeric array
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook.sources.datasets import dataset_path

LABEL_FOLDS = 4
TEXT_FOLDS = 7

_HELD_OUT_FOLD = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name``, inferring the schema from its Parquet files."""
    return spark.read.parquet(dataset_path(data_dir, name))


def held_out(num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the held-out fold among ``num_folds`` folds. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(
        _HELD_OUT_FOLD
    )


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training labels, excluding the fold held out for evaluation."""
    return read_table(spark, data_dir, "labels").where(~held_out(LABEL_FOLDS))
