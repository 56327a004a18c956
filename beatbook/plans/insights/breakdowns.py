"""Breakdowns of the clean table at a finer grain than the standard reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatbook.functions.measures import is_resolved, fill_unknown
from beatbook.operators.ranking import with_row_number

# Label for a rolled-up dimension in subtotal rows.
ALL = "ALL"

_DIMENSIONS = ("incident_year", "police_district", "incident_category")


def build_year_district_category_cube(clean_df: DataFrame) -> DataFrame:
    """Count incidents, distinct cases and resolved incidents for every grouping set of year, district and category.

    ``rolled_up`` is a bitmask of the rolled-up dimensions (year = 4, district = 2, category = 1). It distinguishes a
    subtotal from a literal 'ALL' value in the data.

    A distinct count in a cube would shuffle every row eight times. Instead, each case is attributed to exactly one
    finest-grain group per subtotal. This makes case counts additive, so the cube runs on a small pre-aggregated table.
    """
    incidents = clean_df.withColumn("police_district", fill_unknown("police_district"))
    case_groups = incidents.groupBy("incident_number", *_DIMENSIONS).agg(
        F.count("*").alias("incidents"), F.count_if(is_resolved()).alias("resolved")
    )
    case_flags = {
        f"cases_{grouping_id}": flag.cast("int")
        for grouping_id, flag in sorted(_first_case_group_flags().items())
    }
    measures = ("incidents", "resolved", *case_flags)
    base_aggregates = (
        case_groups.withColumns(case_flags)
        .groupBy(*_DIMENSIONS)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    cube_df = base_aggregates.cube(*_DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("incidents").alias("incident_count"),
        F.array([F.sum(name) for name in case_flags]).alias("cases"),
        F.sum("resolved").alias("resolved_count"),
    )
    label_exprs = [
        f"coalesce(string({name}), '{ALL}') AS {name}" for name in _DIMENSIONS
    ]
    return cube_df.selectExpr(
        "rolled_up",
        *label_exprs,
        "incident_count",
        "cases[rolled_up] AS case_count",
        "resolved_count",
    )


def _first_case_group_flags() -> dict[int, Column]:
    """Map each ``rolled_up`` value to a flag marking a case's first finest-grain group within each subtotal.

    Every subset of the three dimensions is a prefix of one of their rotations, so three sort orders cover all eight
    grouping sets.
    """
    flags = {}
    for rotation in range(len(_DIMENSIONS)):
        sort_cols = _DIMENSIONS[rotation:] + _DIMENSIONS[:rotation]
        case_window = Window.partitionBy("incident_number").orderBy(*sort_cols)
        is_group_start = F.row_number().over(case_window) == 1
        for prefix_len in range(len(sort_cols) + 1):
            if prefix_len:
                is_group_start |= (
                    ~F.lag(sort_cols[prefix_len - 1])
                    .over(case_window)
                    .eqNullSafe(F.col(sort_cols[prefix_len - 1]))
                )
            grouping_id = sum(
                4 >> _DIMENSIONS.index(name) for name in sort_cols[prefix_len:]
            )
            flags.setdefault(
                grouping_id, F.isnotnull("incident_number") & is_group_start
            )
    return flags


def compute_category_mix(clean_df: DataFrame) -> DataFrame:
    """Compute each category's rank, share and ``lift`` (district share / citywide share) within each district."""
    counts = clean_df.groupBy(
        fill_unknown("police_district").alias("police_district"), "incident_category"
    ).agg(F.count("*").alias("incident_count"))
    counts = with_row_number(
        counts,
        ["police_district"],
        [F.desc("incident_count"), "incident_category"],
        "position",
    )
    district_totals = counts.groupBy("police_district").agg(
        F.sum("incident_count").alias("district_count")
    )
    category_totals = counts.groupBy("incident_category").agg(
        F.sum("incident_count").alias("category_count")
    )
    return (
        counts.join(district_totals, "police_district")
        .join(category_totals, "incident_category")
        .withColumn("city_count", counts.agg(F.sum("incident_count")).scalar())
        .selectExpr(
            "police_district",
            "incident_category",
            "incident_count",
            "incident_count / district_count AS district_share",
            "(incident_count / district_count) / (category_count / city_count) AS lift",
            "int(position) AS position",
        )
    )


def find_peak_times(clean_df: DataFrame) -> DataFrame:
    """Return each category's peak weekday (1 is Sunday) and hour, breaking ties by the earliest time in the week."""
    hour_weekday_counts = (
        clean_df.dropna(subset=["incident_datetime"])
        .selectExpr(
            "incident_category",
            "dayofweek(incident_datetime) AS peak_day",
            "hour(incident_datetime) AS peak_hour",
        )
        .groupBy("incident_category", "peak_day", "peak_hour")
        .agg(F.count("*").alias("peak_count"))
    )
    peaks = hour_weekday_counts.groupBy("incident_category").agg(
        F.sum("peak_count").alias("incident_count"),
        F.expr(
            "min_by(struct(peak_day, peak_hour, peak_count), struct(-peak_count, peak_day, peak_hour)) AS peak"
        ),
    )
    return peaks.selectExpr(
        "incident_category",
        "incident_count",
        "peak.*",
        "peak.peak_count / incident_count AS peak_share",
    )
