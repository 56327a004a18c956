"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not cover, on any file system."""

import posixpath
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Replaced outputs are archived in a sibling folder with this name until a retention job removes them.
ARCHIVE_DIR = "_superseded"


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``(FileSystem, Path)`` pair for ``path``."""
    sc = spark.sparkContext
    jvm_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(sc._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path)


def require_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or raise if it does not exist, so that a job fails before writing any output."""
    if not exists(spark, path):
        raise FileNotFoundError(f"input not found: {path}")
    return path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``. The catalog would resolve a relative path against its own folder."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.makeQualified(jvm_path).toString()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if the folder is missing."""
    fs, jvm_path = hadoop_path(spark, folder)
    if not fs.exists(jvm_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jvm_path))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small document as a single UTF-8 file at exactly ``path``."""
    fs, jvm_path = hadoop_path(spark, path)
    stream = fs.create(jvm_path, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read the small UTF-8 file at ``path``, or return None if it does not exist."""
    fs, jvm_path = hadoop_path(spark, path)
    if not fs.exists(jvm_path):
        return None
    stream = fs.open(jvm_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a hash of the names, sizes and modification times of the files at ``path``."""
    files_df = spark.read.format("binaryFile").load(require_path(spark, path))
    combined_hash = files_df.selectExpr(
        "bit_xor(xxhash64(_metadata.file_name, length, modificationTime))"
    ).first()[0]
    return f"{(combined_hash or 0) % 2**64:016x}"


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move a file or folder from ``src`` to ``dst``, which must not exist."""
    (fs, src_path), (_, dst_path) = hadoop_path(spark, src), hadoop_path(spark, dst)
    fs.mkdirs(dst_path.getParent())
    if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
        raise OSError(f"cannot rename {src} to {dst}")


def new_archive_path(spark: SparkSession, folder: str) -> str:
    """Return a unique path in the archive folder next to ``folder``."""
    parent, name = posixpath.split(qualify_path(spark, folder))
    return f"{parent}/{ARCHIVE_DIR}/{name}-{time.time_ns()}"


def archive_folder(spark: SparkSession, folder: str) -> None:
    """Move ``folder``, if it exists, to the archive folder."""
    if exists(spark, folder):
        rename(spark, folder, new_archive_path(spark, folder))


def new_sibling_path(spark: SparkSession, folder: str) -> str:
    """Return a unique path next to ``folder``."""
    return f"{qualify_path(spark, folder)}-{uuid.uuid4().hex[:12]}"


@contextmanager
def incoming(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path for the replacement of ``folder``. Anything left at that path is deleted on exit."""
    staging_path = new_sibling_path(spark, folder)
    try:
        yield staging_path
    finally:
        fs, jvm_path = hadoop_path(spark, staging_path)
        fs.delete(jvm_path, True)


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path that replaces ``folder`` only if the block succeeds. The old folder is archived."""
    with incoming(spark, folder) as staging_path:
        yield staging_path
        archive_folder(spark, folder)
        rename(spark, staging_path, folder)
