"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from enum import Enum
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from beatbook import schemas
from beatbook.operators.versions import first_per_key, last_per_key
from beatbook.sources.versioned import VersionedTable


class StreamingJob(ABC):
    """A job that stores its tables and checkpoint in one folder, and resumes from that folder on restart."""

    input_schema: ClassVar[StructType] = schemas.UPDATES

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def apply(self, batch_df: DataFrame, version: int) -> None:
        """Apply one micro-batch to the tables as ``version``. Must be idempotent under full or partial replay."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of the last completed batch."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with an interval such as '5 minutes'. Without one, process the available input and stop."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        # Version 0 is reserved for seed data loaded before the first batch.
        writer = stream_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: self.apply(batch_df, batch_id + 1)
        )
        return (
            writer.option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input from ``stream_df`` and return the result."""
        self.start(stream_df).awaitTermination()
        return self.read()

    def _table(
        self, name: str, schema: StructType, key: str | None = "row_id"
    ) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{name}", schema, key)


class KeepPolicy(Enum):
    """Which record to keep when deduplicating by key."""

    FIRST = "<"
    LAST = ">"


def select_rows_to_upsert(
    batch_df: DataFrame,
    table: VersionedTable,
    version: int,
    order_col: str,
    keep: KeepPolicy,
) -> DataFrame:
    """Deduplicate ``batch_df`` by key and return the rows that are new or supersede an existing row.

    Rows are compared on ``order_col`` according to ``keep``, against the state of ``table`` before ``version``.
    """
    deduplicated_df = (first_per_key if keep is KeepPolicy.FIRST else last_per_key)(
        batch_df, table.key, order_col
    )
    existing_df = table.read(before=version, keys=batch_df).selectExpr(
        table.key, f"{order_col} AS _stored"
    )
    joined_df = deduplicated_df.join(existing_df, table.key, "left")
    return joined_df.where(f"_stored IS NULL OR {order_col} {keep.value} _stored").drop(
        "_stored"
    )
