"""Read and write a tokenised corpus as compressed bit or byte planes.

The token ids of all documents, each terminated by an EOS id, form one stream sorted by ascending document key. The
stream is stored in a directory of two Parquet tables, which Spark commits atomically on any file system:

``segments/``
    One row per group of consecutive whole documents. Its ids are split into chunks of ``chunk_ids`` tokens, and each
    chunk is transposed into bit or byte planes with one zstandard frame per plane. ``frames`` holds the concatenated
    frames. ``chunk_index`` lists the byte offsets of each chunk's frames, so readers decompress only the chunks needed.
``shards/``
    One row per task that wrote segments, with its ``start`` offset in the stream. This table is written last, so it
    also serves as the completion marker.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from beatbook.llm.arrays import to_list_array, to_string_array, lengths_to_offsets
from beatbook.llm.batches import iter_text_slices
from beatbook.llm.planes import PlaneCodec
from beatbook.llm.steps import PACKED_WRITE_OPTIONS, broadcast_if_small
from beatbook.llm.text_encoder import TextEncoder
from beatbook.llm.vocabularies import BYTE_BPE_FILE, cache_per_worker, read_tokenizer

CHUNK_IDS = 65_536

_SEGMENT_SCHEMA = (
    "shard int, offset bigint, n_tokens bigint, doc_ids array<bigint>, doc_tokens array<bigint>, "
    "chunk_ids int, plane_bits int, chunk_index array<array<bigint>>, frames binary"
)
_SHARD_SCHEMA = "shard int, start bigint, n_tokens bigint"


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | None = None,
    *,
    end_id: int = 0,
    chunk_ids: int = CHUNK_IDS,
    plane_bits: int = 8,
    key: str = "doc_id",
    text: str = "text",
) -> None:
    """Tokenise ``docs`` and write them to a new directory at ``path``, with one range shuffle of the texts.

    A null or empty text is stored as just ``end_id``, and a very long text gets its own segment. Null keys sort first.
    Rows with duplicate keys are all written, ordered by text. Other columns are ignored, and empty input produces a
    dataset that reads back empty.
    """
    if chunk_ids <= 0 or chunk_ids % 8:
        raise ValueError("chunk_ids must be a positive multiple of 8")
    spark = docs.sparkSession
    get_encoder = cache_per_worker(
        spark, read_tokenizer(tokenizer_path, BYTE_BPE_FILE), TextEncoder
    )
    schema = to_arrow_schema(StructType.fromDDL(_SEGMENT_SCHEMA))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = get_encoder()
        codec = PlaneCodec(plane_bits)
        segment_offset = 0
        for batch in batches:
            for row_slice, texts in iter_text_slices(batch["text"]):
                ids, offsets = encode(texts)
                ids = np.insert(ids, offsets[1:], end_id)
                chunk_index, frames = _pack_chunks(ids, chunk_ids, codec)
                segment = {
                    "shard": TaskContext.get().partitionId(),
                    "offset": segment_offset,
                    "n_tokens": len(ids),
                    "doc_ids": batch["doc_id"][row_slice].to_pylist(),
                    "doc_tokens": np.diff(offsets) + 1,
                    "chunk_ids": chunk_ids,
                    "plane_bits": plane_bits,
                    "chunk_index": chunk_index,
                    "frames": frames,
                }
                yield pa.RecordBatch.from_pylist([segment], schema)
                segment_offset += len(ids)

    texts = docs.select(
        F.col(key).cast("bigint").alias("doc_id"),
        F.col(text).cast("string").alias("text"),
    )
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    sorted_texts.mapInArrow(encode_partition, _SEGMENT_SCHEMA).write.options(
        **PACKED_WRITE_OPTIONS
    ).parquet(f"{path}/segments")

    # The unpartitioned window is safe: it only processes one row per task of the write above.
    shard_sizes = (
        _read_segments(spark, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shard_sizes.select("shard", start.alias("start"), "n_tokens").write.parquet(
        f"{path}/shards"
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids``, including the EOS id.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers. No shuffle is required.
    """

    def decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _iter_rows(batches):
            lengths = np.array(segment["doc_tokens"])
            offsets = lengths_to_offsets(lengths)
            ids = _unpack_ids(segment, 0, segment["n_tokens"]).astype("<u4", copy=False)
            yield pa.record_batch(
                {
                    "doc_id": pa.array(segment["doc_ids"], pa.int64()),
                    "start": segment["start"] + offsets[:-1],
                    "n_tokens": lengths,
                    "ids": to_string_array(
                        ids.view(np.uint8), 4 * offsets, pa.large_binary()
                    ).cast(pa.binary()),
                }
            )

    output_schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return _read_segments_with_starts(spark, path).mapInArrow(
        decode_documents, output_schema
    )


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read the token range ``[start, stop)`` as one row of ``start`` and ``ids`` per overlapping segment."""

    def decode_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _iter_rows(batches):
            local_start = max(start - segment["start"], 0)
            local_stop = min(stop - segment["start"], segment["n_tokens"])
            ids = _unpack_ids(segment, local_start, local_stop).astype(np.int64)
            yield pa.record_batch(
                {
                    "start": [segment["start"] + local_start],
                    "ids": to_list_array(ids, np.array([0, len(ids)])),
                }
            )

    overlaps = F.greatest("start", F.lit(start)) < F.least(
        F.col("start") + F.col("n_tokens"), F.lit(stop)
    )
    # Collect the shard bounds as literals so that predicate pushdown skips the other shards' files.
    min_shard, max_shard = (
        _read_shards(spark, path)
        .where(overlaps)
        .agg(F.min("shard"), F.max("shard"))
        .first()
    )
    segments = _read_segments_with_starts(spark, path).where(
        F.col("shard").between(min_shard, max_shard) & overlaps
    )
    return segments.mapInArrow(decode_range, "start bigint, ids array<bigint>")


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{path}/segments")


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")


def _read_segments_with_starts(spark: SparkSession, path: str) -> DataFrame:
    shard_starts = broadcast_if_small(
        _read_shards(spark, path).select("shard", "start")
    )
    return (
        _read_segments(spark, path)
        .join(shard_starts, "shard")
        .withColumn("start", F.col("start") + F.col("offset"))
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_index in range(batch.num_rows):
            yield batch.slice(row_index, 1).to_pylist()[0]


def _pack_chunks(
    ids: np.ndarray, chunk_ids: int, codec: PlaneCodec
) -> tuple[list[list[int]], bytes]:
    chunk_index, packed = [], bytearray()
    for start in range(0, len(ids), chunk_ids):
        chunk_index.append([len(packed)])
        for frame in codec.pack(ids[start : start + chunk_ids]):
            packed += frame
            chunk_index[-1].append(len(packed))
    return chunk_index, bytes(packed)


def _unpack_ids(segment: dict, start: int, stop: int) -> np.ndarray:
    """Return a segment's token ids in ``[start, stop)``, decompressing only the chunks that contain them."""
    codec = PlaneCodec(segment["plane_bits"])
    frames = memoryview(segment["frames"])
    chunk_size = segment["chunk_ids"]
    chunks = [
        codec.unpack(
            [frames[begin:end] for begin, end in pairwise(frame_offsets)], np.uint32
        )
        for frame_offsets in segment["chunk_index"][
            start // chunk_size : (stop - 1) // chunk_size + 1
        ]
    ]
    return np.concatenate(chunks)[start % chunk_size :][: stop - start]
