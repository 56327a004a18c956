"""Audits that reconcile row counts across layers and detect inconsistent fields and conflicting versions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook import schemas
from beatbook.functions import epoch, parsing
from beatbook.functions.measures import WEEKDAY_NAMES, sum_or_zero
from beatbook.operators.skew import salted_join
from beatbook.operators.versions import last_per_key
from beatbook.plans.ingest import rules
from beatbook.sources.literals import array_literal
from beatbook.sources.scratch import materialize


def reconcile_load(staged_df: DataFrame) -> DataFrame:
    """Return one row of record counts from staging to the training input, computed in a single pass.

    Each staged record is classified as not admitted, invalid, duplicate or loaded. Loaded rows with coordinates are
    clean, and clean rows with a datetime become feature rows.
    """
    records = rules.validate_records(staged_df, "record_no").selectExpr(
        "record_no",
        "if(reason IS NULL, row_id, NULL) AS loadable_id",
        f"{rules.NOT_ADMITTED} AS not_admitted",
        "latitude IS NOT NULL AND longitude IS NOT NULL AS located",
        "incident_datetime IS NOT NULL AS dated",
    )
    stats_by_id = records.groupBy("loadable_id").agg(
        F.count("*").alias("records"),
        F.count_if("not_admitted").alias("not_admitted"),
        F.min_by("located", "record_no").alias("located"),
        F.min_by("dated", "record_no").alias("dated"),
    )
    return stats_by_id.withColumn("loaded", F.isnotnull("loadable_id")).agg(
        sum_or_zero("records").alias("staged_rows"),
        sum_or_zero("not_admitted").alias("not_admitted_rows"),
        sum_or_zero(F.expr("if(loaded, 0, records - not_admitted)")).alias(
            "invalid_rows"
        ),
        sum_or_zero(F.expr("if(loaded, records - 1, 0)")).alias("duplicate_rows"),
        F.expr("count_if(loaded) AS loaded_rows"),
        F.expr("count_if(loaded AND located) AS clean_rows"),
        F.expr("count_if(loaded AND located AND dated) AS feature_rows"),
    )


def find_duplicate_conflicts(staged_df: DataFrame) -> DataFrame:
    """Return the record count, distinct version count and conflicting fields of each duplicated row ID in staging.

    Duplicate IDs are found on a two-column projection first, so only their few records are shuffled at full width.
    """
    ids = staged_df.select(
        "record_no", parsing.read_rounded_bigint("row_id").alias("row_id")
    ).dropna()
    duplicate_ids = ids.groupBy("row_id").count().where("count > 1").drop("count")
    duplicates = materialize(salted_join(ids, duplicate_ids, ["row_id"]), "copies")

    fields = sorted(name for name in schemas.CSV_FIELDS if name != "row_id")
    values_expr = "array({})".format(
        ", ".join(f"coalesce({name}, '')" for name in fields)
    )
    versions = (
        duplicates.join(staged_df.drop("row_id"), "record_no")
        .groupBy("row_id", F.expr(values_expr).alias("values"))
        .agg(
            F.count("*").alias("copies"),
            F.min("record_no").alias("first"),
            F.max("record_no").alias("last"),
        )
    )
    diff_exprs = ", ".join(
        f"if(min(values[{i}]) < max(values[{i}]), '{name}', NULL)"
        for i, name in enumerate(fields)
    )
    return versions.groupBy("row_id").agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
        F.min("first").alias("first_record_no"),
        F.max("last").alias("last_record_no"),
        F.expr(f"concat_ws(',', {diff_exprs}) AS differing_columns"),
    )


def count_missing_coordinates(raw_df: DataFrame) -> DataFrame:
    """Count rows excluded from the clean table for missing one or both coordinates, by category and filing channel."""
    counts = raw_df.groupBy(
        "incident_category", F.expr("if(filed_online, 'online', 'desk') AS channel")
    ).agg(
        F.count("*").alias("raw_rows"),
        F.expr("count_if(latitude IS NULL OR longitude IS NULL) AS dropped_rows"),
        F.expr(
            "count_if((latitude IS NULL) != (longitude IS NULL)) AS half_located_rows"
        ),
    )
    return counts.withColumn("dropped_share", F.col("dropped_rows") / F.col("raw_rows"))


def count_calendar_mismatches(raw_df: DataFrame) -> DataFrame:
    """Count mismatches with the datetime for each of the published year, weekday, date and time columns.

    The reports use year and weekday as published but derive month and hour from the datetime, so they may assign
    these rows to the wrong period. Times are compared to the minute, and only where both sides are non-null. Weekdays
    are matched case-insensitively and may be abbreviated to three or more letters. Any spelling other than the
    publisher's standard one counts in ``misspelled_rows``, and unrecognized weekdays are not compared.
    """
    date = epoch.millis_to_date("incident_datetime")
    minute_of_day = (
        f"pmod(incident_datetime, {epoch.MS_PER_DAY}) DIV {epoch.MS_PER_MINUTE}"
    )
    day_map = {
        name[:length].lower(): index
        for index, name in enumerate(WEEKDAY_NAMES)
        for length in range(3, 10)
    }
    day_map = F.map_from_arrays(
        array_literal(day_map, "string"), array_literal(day_map.values(), "int")
    )
    mismatch_flags = {
        "incident_year": F.col("incident_year") != F.year(date),
        "incident_day_of_week": F.try_element_at(
            day_map, F.lower(F.trim("incident_day_of_week"))
        )
        != F.weekday(date),
        "incident_date": epoch.millis_to_date("incident_date") != date,
        "incident_time": F.expr(
            f"incident_time DIV {epoch.MS_PER_MINUTE} != {minute_of_day}"
        ),
    }
    summary_exprs = ", ".join(
        f"struct('{name}' AS column_name, count({name}) AS compared_rows, count_if({name}) AS mismatched_rows,"
        f" min(if({name}, row_id, NULL)) AS first_row_id,"
        f" {'count_if(misspelled)' if name == 'incident_day_of_week' else '0L'} AS misspelled_rows)"
        for name in mismatch_flags
    )
    is_misspelled = ~F.col("incident_day_of_week").isin(*WEEKDAY_NAMES)
    return raw_df.withColumns(
        mismatch_flags | {"misspelled": is_misspelled}
    ).selectExpr(f"inline(array({summary_exprs}))")


def count_corrections_by_column(stored_df: DataFrame, updates: DataFrame) -> DataFrame:
    """Count, per column, the stored rows whose value the latest export fills, clears or changes.

    These are the updates that an insert-only load would miss.
    """
    columns = [name for name in schemas.RAW.names if name != "row_id"]
    joined_df = stored_df.alias("old").join(
        last_per_key(updates, "row_id", "update_id").alias("new"), "row_id"
    )
    change_type_exprs = (
        f"""CASE WHEN old.{name} <=> new.{name} THEN NULL WHEN old.{name} IS NULL THEN 'filled'
                 WHEN new.{name} IS NULL THEN 'cleared' ELSE 'changed' END AS {name}"""
        for name in columns
    )
    corrections = (
        joined_df.selectExpr(*change_type_exprs)
        .unpivot([], columns, "column_name", "correction")
        .dropna()
    )
    return corrections.groupBy("column_name", "correction").agg(
        F.count("*").alias("row_count")
    )
