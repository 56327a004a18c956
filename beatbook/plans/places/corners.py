"""Street intersections, keyed by ``cnn``. The key can be skewed: one intersection may have a large share of rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatbook.functions.epoch import MS_PER_DAY
from beatbook.functions.measures import fill_unknown
from beatbook.operators.sketches import estimate_frequent_values
from beatbook.operators.trailing import with_trailing_counts
from beatbook.plans.warehouse.clean import IS_CLEAN

TOP_INTERSECTIONS = 10
LOOKBACK_DAYS = 7

# This threshold and error find every intersection with at least 0.2% of the incidents and none with under 0.1%.
HEAVY_HITTER_MIN_SHARE = 0.0015
HEAVY_HITTER_ERROR = 0.0004


def get_top_intersections(
    clean_df: DataFrame, top_n: int = TOP_INTERSECTIONS
) -> DataFrame:
    """Return each district's top intersections with their most frequent spelling and share of district incidents."""
    spelling_counts = (
        clean_df.dropna(subset=["cnn"])
        .groupBy(
            fill_unknown("police_district").alias("police_district"),
            "cnn",
            "intersection",
        )
        .count()
    )
    intersection_counts = spelling_counts.groupBy("police_district", "cnn").agg(
        F.expr(
            "min_by(intersection, struct(intersection IS NULL, -count, intersection)) AS intersection"
        ),
        F.sum("count").alias("incident_count"),
    )
    # With row_number as the only window function, Spark limits before the shuffle, so no task gets a whole district.
    row_number = F.row_number().over(
        Window.partitionBy("police_district").orderBy(F.desc("incident_count"), "cnn")
    )
    top_df = intersection_counts.withColumn("position", row_number).where(
        F.col("position") <= top_n
    )
    district_totals = spelling_counts.groupBy("police_district").agg(
        F.sum("count").alias("district_count")
    )
    return top_df.join(district_totals, "police_district").selectExpr(
        "police_district",
        "cnn",
        "position",
        "intersection",
        "incident_count",
        "incident_count / district_count AS district_share",
    )


def compute_recent_activity(raw_df: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Compute each clean incident's trailing counts over ``days`` and time since the previous one, by intersection."""
    valid_df = raw_df.where(
        f"{IS_CLEAN} AND cnn IS NOT NULL AND incident_datetime IS NOT NULL"
    )
    events = valid_df.select("row_id", "cnn", "incident_category", "incident_datetime")
    return with_trailing_counts(
        events, "cnn", "incident_category", "incident_datetime", days * MS_PER_DAY
    ).selectExpr(
        "row_id",
        "cnn",
        "recent_count",
        "recent_same_kind AS recent_same_category",
        "since_previous AS ms_since_previous",
    )


def estimate_frequent_intersections(clean_df: DataFrame) -> DataFrame:
    """Return the heavy-hitter intersections with their approximate incident counts."""
    return estimate_frequent_values(
        clean_df, "cnn", min_share=HEAVY_HITTER_MIN_SHARE, error=HEAVY_HITTER_ERROR
    )
