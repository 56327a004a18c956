"""Case-level aggregation and linkage.

A case is all rows sharing an incident number: an initial report and its supplements, each with one or more offences.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook.functions import epoch
from beatbook.functions.measures import is_resolved, fill_unknown, period_label
from beatbook.operators import sketches
from beatbook.operators.components import LOCAL_EDGE_THRESHOLD, with_components
from beatbook.operators.skew import salted_join
from beatbook.plans.insights.breakdowns import ALL
from beatbook.sources.scratch import materialize


def aggregate_cases(raw_df: DataFrame) -> DataFrame:
    """Return one row per case with its counts, first and last report timestamps, and latest resolution."""
    cases = (
        raw_df.dropna(subset=["incident_number"])
        .groupBy("incident_number")
        .agg(
            F.count("*").alias("row_count"),
            F.countDistinct("incident_id").alias("report_count"),
            # Categories have low cardinality, so use collect_set. A second countDistinct would triple the rows.
            F.size(F.collect_set("incident_category"))
            .cast("bigint")
            .alias("category_count"),
            F.min("report_datetime").alias("first_reported"),
            F.max("report_datetime").alias("last_reported"),
            F.max_by("resolution", F.struct("report_datetime", "row_id")).alias(
                "latest_resolution"
            ),
        )
    )
    return cases.withColumns(
        {
            "first_reported": epoch.millis_to_timestamp("first_reported"),
            "last_reported": epoch.millis_to_timestamp("last_reported"),
            "resolved": is_resolved("latest_resolution"),
        }
    )


def link_cases(
    raw_df: DataFrame, finish_edges: int = LOCAL_EDGE_THRESHOLD
) -> DataFrame:
    """Assign each case to its connected component in the graph of cases that share dispatch calls.

    Each case on a call is linked to that call's lowest incident number rather than to every other case, so the edge
    count grows linearly with the number of cases per call.
    """
    case_call_counts = (
        raw_df.dropna(subset=["incident_number"])
        .groupBy("incident_number", "cad_number")
        .count()
    )
    case_call_counts = materialize(case_call_counts, "calls")
    nodes = case_call_counts.groupBy(F.col("incident_number").alias("node")).agg(
        F.sum("count").alias("weight")
    )

    calls = case_call_counts.where("cad_number IS NOT NULL").selectExpr(
        "cad_number", "incident_number AS b"
    )
    shared_calls = (
        calls.groupBy("cad_number")
        .agg(F.min("b").alias("a"), F.count("*").alias("cases"))
        .where("cases > 1")
    )
    edges = salted_join(calls, shared_calls, ["cad_number"])

    return with_components(nodes, edges, finish_edges).selectExpr(
        "node AS incident_number",
        "group_id",
        "group_size AS group_cases",
        "group_weight AS group_rows",
    )


def estimate_distinct_cases(clean_df: DataFrame) -> DataFrame:
    """Count incidents and estimate distinct cases per district and month, per district, per month, and overall.

    Subtotals merge the district-month sketches, so a case that spans months or districts is counted only once.
    """
    district_month_sketches = (
        clean_df.dropna(subset=["incident_datetime"])
        .groupBy(
            fill_unknown("police_district").alias("police_district"),
            F.year("incident_datetime").alias("year"),
            F.month("incident_datetime").alias("month"),
        )
        .agg(
            F.count("*").alias("incidents"),
            sketches.distinct_sketch("incident_number").alias("cases"),
        )
        .withColumn("period", period_label("year", "month"))
    )
    cube_df = district_month_sketches.cube("police_district", "period").agg(
        F.expr(
            "array('district_month', 'district', 'month', 'total')[int(grouping_id())] AS level"
        ),
        F.sum("incidents").alias("incident_count"),
        sketches.distinct_estimate("cases").alias("case_estimate"),
    )
    return cube_df.fillna(ALL).select(
        "level", "police_district", "period", "incident_count", "case_estimate"
    )
