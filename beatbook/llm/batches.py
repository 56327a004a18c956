"""Helpers for applying Python functions to a text column in size-bounded Arrow batches."""

import uuid
from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from beatbook.llm.arrays import iter_bounded_slices

# Intermediate arrays use tens of bytes per byte of text, so this limit bounds task memory.
SLICE_BYTES = 2 * 2**20

TextProcessor = Callable[[pa.LargeStringArray], Mapping[str, object]]


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, pa.LargeStringArray]]:
    """Yield ``(row_slice, texts)`` chunks of about ``max_bytes``. Texts are never split, and nulls become empty."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    for row_slice in iter_bounded_slices(sizes, max_bytes):
        # Copy to rebase the offsets to 0. Some Arrow kernels misread a slice that was cast without being copied.
        yield row_slice, pa.concat_arrays([texts[row_slice]]).cast(
            pa.large_string()
        ).fill_null("")


def make_temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_text_columns(
    docs: DataFrame,
    text_col: str,
    schema_ddl: str,
    make_processor: Callable[[], TextProcessor],
) -> DataFrame:
    """Add the columns declared in ``schema_ddl`` by applying a text processor to slices of ``text_col``.

    ``make_processor`` is called once per task. Only the text column is sent to Python, and there is no shuffle.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = make_processor()
        for batch in batches:
            for _, texts in iter_text_slices(batch):
                yield pa.record_batch(
                    dict(processor(texts)), arrow_schema
                ).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer does not inline it into downstream filters and evaluate it twice.
    process_udf = F.arrow_udf(process_batches, schema).asNondeterministic()
    result_col = make_temp_column_name()
    new_columns = {name: F.col(result_col)[name] for name in schema.names}
    return (
        docs.withColumn(result_col, process_udf(F.col(text_col).cast("string")))
        .withColumns(new_columns)
        .drop(result_col)
    )
