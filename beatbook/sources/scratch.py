"""Scratch storage for intermediate results that must survive executor loss.

Results are written to a per-process subfolder of the shared folder configured for the cluster in
``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from beatbook.sources import filesystem

_PROCESS_FOLDER = f"beatbook-{uuid.uuid4().hex}"
_folders_in_use: set[str] = set()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="beatbook-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch folder path."""
    process_folder = f"{_get_scratch_root(spark)}/{_PROCESS_FOLDER}"
    _folders_in_use.add(process_folder)
    return f"{process_folder}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to scratch space and read them back.

    This truncates the lineage, lets several consumers share one computation, and gives the optimizer a measured size.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, purpose)
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a block. Lineage is preserved, so partitions lost with an executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete the scratch folders created by this process. DataFrames backed by them become unreadable."""
    while _folders_in_use:
        fs, jvm_path = filesystem.hadoop_path(spark, _folders_in_use.pop())
        fs.delete(jvm_path, True)
