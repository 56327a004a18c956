"""Column profiles. Each scans its table once, regardless of the number of columns profiled."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook import schemas
from beatbook.functions.measures import sum_or_zero
from beatbook.operators import sketches
from beatbook.operators.ranking import with_row_number
from beatbook.plans.ingest import rules
from beatbook.sources.literals import create_literal_df

CATEGORICAL_COLUMNS = (
    "incident_year",
    "incident_day_of_week",
    "report_type_code",
    "filed_online",
    "incident_category",
    "incident_subcategory",
    "resolution",
    "police_district",
    "analysis_neighborhood",
    "supervisor_district",
)

_FREQUENCIES_SCHEMA = schemas.schema_of(
    column_name=schemas.TEXT, value=schemas.TEXT, row_count=schemas.BIGINT
)


def _count_values(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return the ``row_count`` per column and ``value`` (cast to string), including nulls.

    Every column also gets a null placeholder with a zero count, so that it is profiled even if the table is empty.
    """
    columns = list(columns)
    string_df = df.selectExpr(*(f"string(`{name}`) AS `{name}`" for name in columns))
    value_counts = (
        string_df.unpivot([], columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    placeholders = create_literal_df(
        df.sparkSession, [(name, None, 0) for name in columns], _FREQUENCIES_SCHEMA
    )
    return placeholders.union(value_counts)


def profile_text_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Profile each text column's missing (null or empty) values.

    Also reports the exact distinct count, minimum, maximum and maximum length of the non-missing values.
    """
    frequencies = _count_values(df, columns).withColumn(
        "value", F.expr("nullif(value, '')")
    )
    missing_count = F.sum(F.expr("if(value IS NULL, row_count, 0)"))
    return frequencies.groupBy("column_name").agg(
        missing_count.alias("missing_count"),
        F.try_divide(missing_count, F.sum("row_count")).alias("missing_rate"),
        F.count("value").alias("distinct_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.max(F.length("value")).alias("max_length"),
    )


def profile_type_coercion(staged_df: DataFrame) -> DataFrame:
    """Count missing, parseable and unparseable values per typed column, with the most frequent unparseable value."""
    # Map parseable values to null and missing ones to '', so only unparseable strings are shuffled as distinct keys.
    unparsed_df = staged_df.withColumns(
        {
            name: F.when(F.isnull(parse(name)), F.expr(f"coalesce({name}, '')"))
            for name, parse in rules.READERS.items()
        }
    )
    return (
        _count_values(unparsed_df, rules.READERS)
        .groupBy("column_name")
        .agg(
            F.expr("sum(if(value = '', row_count, 0)) AS missing_count"),
            F.expr("sum(if(value IS NULL, row_count, 0)) AS readable_count"),
            F.expr("sum(if(value != '', row_count, 0)) AS unreadable_count"),
            F.expr(
                "min_by(value, struct(-row_count, value)) FILTER (WHERE value != '') AS top_unreadable"
            ),
        )
    )


def build_frequency_tables(
    df: DataFrame, columns: tuple[str, ...] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Return each column's non-null values with their row count, share of all rows and rank within the column."""
    sort_order = [F.isnull("value"), F.desc("row_count"), "value"]
    ranked_df = with_row_number(
        _count_values(df, columns), ["column_name"], sort_order, "position"
    )
    total_rows = (
        ranked_df.where(F.col("column_name") == columns[0])
        .agg(F.sum("row_count"))
        .scalar()
    )
    shares = ranked_df.where("value IS NOT NULL").withColumn(
        "share", F.col("row_count") / total_rows
    )
    return shares.selectExpr(
        "column_name", "value", "row_count", "share", "int(position) AS position"
    )


def estimate_cardinality(df: DataFrame) -> DataFrame:
    """Return each column's exact null count and approximate distinct count, shuffling only sketches."""
    buckets = df.select(
        *map(sketches.fingerprint, df.columns), sketches.merge_bucket()
    ).groupBy("_lane")
    summaries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.expr(f"count(*) - count(`{name}`) AS nulls"),
            sketches.distinct_sketch(name).alias("sketch"),
        )
        for name in df.columns
    ]
    bucket_summaries = buckets.agg(F.array(summaries).alias("summaries")).select(
        F.inline("summaries")
    )
    placeholders = create_literal_df(
        df.sparkSession, [(name,) for name in df.columns], _FREQUENCIES_SCHEMA[:1]
    )
    return (
        bucket_summaries.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            sum_or_zero("nulls").alias("null_count"),
            sketches.distinct_estimate("sketch").alias("distinct_estimate"),
        )
    )
