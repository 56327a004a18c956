"""SCD Type 2 incident history: every version of each incident with its validity interval."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatbook import schemas
from beatbook.operators.versions import last_per_key
from beatbook.schemas import BIGINT, BOOLEAN, TIMESTAMP_NTZ, INT

HISTORY_SCHEMA = schemas.alter_schema(
    schemas.RAW,
    update_id=BIGINT,
    version=INT,
    valid_from=TIMESTAMP_NTZ,
    valid_to=TIMESTAMP_NTZ,
    is_current=BOOLEAN,
)

UPDATES_PER_CHUNK = 1_000_000

_CHUNK_KEYS = ["row_id", "run"]


def build_history(
    raw_df: DataFrame, updates_df: DataFrame, chunk_size: int = UPDATES_PER_CHUNK
) -> DataFrame:
    """Build each incident's history from its raw row and its updates in id order, dropping consecutive duplicates.

    Updates may be heavily skewed toward one ``row_id``, so versions are compared within chunks of ``chunk_size``
    update ids. One summary row per chunk propagates version offsets and timestamps across chunk boundaries.
    """
    deduped_df = updates_df.distinct().withColumnRenamed("exported_at", "valid_from")
    versions_df = raw_df.unionByName(deduped_df, allowMissingColumns=True).withColumns(
        {
            "run": F.expr(f"coalesce(update_id DIV {chunk_size}, {-(2**63)}L)"),
            "digest": F.sha2(F.to_json(F.struct(*schemas.RAW.names)), 256),
        }
    )
    chunk_window = Window.partitionBy(_CHUNK_KEYS).orderBy("update_id")
    versions_df = (
        versions_df.withColumn(
            "repeats", F.col("digest").eqNullSafe(F.lag("digest").over(chunk_window))
        )
        .where("NOT repeats")
        .withColumns(
            {
                "place": F.row_number().over(chunk_window),
                "next_in_run": F.lead("valid_from").over(chunk_window),
            }
        )
    )

    chunks_df = versions_df.groupBy(_CHUNK_KEYS).agg(
        F.count("*").alias("size"),
        F.min_by("digest", "place").alias("opening"),
        F.max_by("digest", "place").alias("closing"),
        *(
            F.max(F.expr(f"if(place = {row_num}, valid_from, NULL)")).alias(
                f"from_{row_num}"
            )
            for row_num in (1, 2)
        ),
    )
    asc_window = Window.partitionBy("row_id").orderBy("run")
    desc_window = (
        Window.partitionBy("row_id")
        .orderBy(F.desc("run"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    version_count = F.expr("size - skipped")
    first_valid_from = F.expr("if(skipped = 0, from_1, from_2)")
    chunks_df = chunks_df.withColumn(
        "skipped",
        F.col("opening").eqNullSafe(F.lag("closing").over(asc_window)).cast("int"),
    ).select(
        *_CHUNK_KEYS,
        "skipped",
        (F.sum(version_count).over(asc_window) - version_count).alias("earlier"),
        F.last(first_valid_from, ignorenulls=True)
        .over(desc_window)
        .alias("next_after_run"),
    )
    return (
        versions_df.join(chunks_df, _CHUNK_KEYS)
        .where("place > skipped")
        .withColumn("version", F.expr("int(earlier + place - skipped)"))
        .withColumn("valid_to", F.coalesce("next_in_run", "next_after_run"))
        .withColumn("is_current", F.isnull("valid_to"))
        .select(HISTORY_SCHEMA.names)
    )


def as_of(history_df: DataFrame, update_id: int) -> DataFrame:
    """Return a snapshot of the raw table with all updates up to and including ``update_id`` applied."""
    versions_df = history_df.where(
        F.isnull("update_id") | (F.col("update_id") <= update_id)
    )
    return last_per_key(versions_df, "row_id", "version").select(schemas.RAW.names)
