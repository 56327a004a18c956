"""The nine standard reports.

Each report aggregates ``tallies``, a DataFrame of dimension columns and additive measures. A single report reads one
row per incident, and Spark prunes the scan to its columns. For several reports the measures are pre-aggregated in one
shared scan, and the same functions then run on that small table.
"""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from beatbook.functions.measures import is_resolved, fill_unknown, percent, sum_or_zero
from beatbook.operators.ranking import get_top_n
from beatbook.plans.ingest.rules import FIRST_YEAR
from beatbook.schemas import BIGINT, DOUBLE, INT, TEXT, schema_of
from beatbook.sources.scratch import materialize

TOP_CATEGORIES = 10
TOP_NEIGHBORHOODS = 15

MEASURES = ("incident_count", "resolved", "latitudes", "longitudes")


def build_incident_measures(clean_df: DataFrame) -> DataFrame:
    """Return the dimensions and measures of each clean incident. Hour and month are null if the datetime is null."""
    return clean_df.withColumn("resolved", is_resolved()).selectExpr(
        "incident_category",
        "police_district",
        "analysis_neighborhood",
        "incident_year",
        "incident_day_of_week",
        "month(incident_datetime) AS month",
        "hour(incident_datetime) AS hour_of_day",
        "1L AS incident_count",
        "bigint(resolved) AS resolved",
        "latitude AS latitudes",
        "longitude AS longitudes",
    )


def _count_by_keys(tallies: DataFrame, *keys: str | Column) -> DataFrame:
    """Count incidents grouped by ``keys``, dropping groups with a null key."""
    return (
        tallies.groupBy(*keys)
        .agg(sum_or_zero("incident_count").alias("incident_count"))
        .dropna()
    )


def top_categories(tallies: DataFrame) -> DataFrame:
    """Return the most frequent categories, each with its percentage of all incidents."""
    counts = _count_by_keys(tallies, "incident_category")
    top_df = get_top_n(counts, "incident_count", "incident_category", TOP_CATEGORIES)
    with_total_df = top_df.withColumn(
        "total", counts.agg(F.sum("incident_count")).scalar()
    )
    return with_total_df.withColumn("pct", percent("incident_count", "total")).drop(
        "total"
    )


def by_hour(tallies: DataFrame) -> DataFrame:
    """Count incidents per hour of the day."""
    return _count_by_keys(tallies, "hour_of_day").orderBy("hour_of_day")


def by_weekday(tallies: DataFrame) -> DataFrame:
    """Count incidents per published weekday name, highest count first."""
    return _count_by_keys(tallies, "incident_day_of_week").orderBy(
        F.desc("incident_count"), "incident_day_of_week"
    )


def by_district(tallies: DataFrame) -> DataFrame:
    """Return the incident count and mean coordinates per district, highest count first."""
    districts = tallies.groupBy(
        fill_unknown("police_district").alias("police_district")
    ).agg(
        F.sum("incident_count").alias("incident_count"),
        F.expr("round(sum(latitudes) / sum(incident_count), 4) AS avg_lat"),
        F.expr("round(sum(longitudes) / sum(incident_count), 4) AS avg_lon"),
    )
    return districts.orderBy(F.desc("incident_count"), "police_district")


def by_month(tallies: DataFrame) -> DataFrame:
    """Count incidents by published year and the month derived from the datetime."""
    in_range_df = tallies.where(F.col("incident_year") >= FIRST_YEAR)
    return _count_by_keys(in_range_df, "incident_year", "month").orderBy(
        "incident_year", "month"
    )


def resolution_rates(tallies: DataFrame) -> DataFrame:
    """Return the percentage of resolved incidents in the most frequent categories, highest first.

    Both counts come from one aggregation, so selecting the top categories needs no second scan or join.
    """
    totals = tallies.groupBy("incident_category").agg(
        F.sum("incident_count").alias("total"), F.sum("resolved").alias("resolved")
    )
    top_df = get_top_n(totals, "total", "incident_category", TOP_CATEGORIES)
    rates = top_df.withColumn("resolution_rate_pct", percent("resolved", "total"))
    return rates.orderBy(F.desc("resolution_rate_pct"), "incident_category")


def busiest_neighborhoods(tallies: DataFrame) -> DataFrame:
    """Return the neighborhoods with the most incidents."""
    counts = _count_by_keys(
        tallies, fill_unknown("analysis_neighborhood").alias("neighborhood")
    )
    return get_top_n(counts, "incident_count", "neighborhood", TOP_NEIGHBORHOODS)


def by_hour_and_weekday(tallies: DataFrame) -> DataFrame:
    """Count incidents per hour and published weekday name."""
    return _count_by_keys(tallies, "hour_of_day", "incident_day_of_week").orderBy(
        "hour_of_day", "incident_day_of_week"
    )


def headline_figures(tallies: DataFrame) -> DataFrame:
    """Return one row with the counts of incidents, distinct categories and distinct non-null districts."""
    counts = tallies.groupBy("incident_category", "police_district").agg(
        F.sum("incident_count").alias("incidents")
    )
    return counts.agg(
        sum_or_zero("incidents").alias("total_incidents"),
        F.countDistinct("incident_category").alias("distinct_categories"),
        F.countDistinct("police_district").alias("distinct_districts"),
    )


class Report(NamedTuple):
    """A report definition: its directory and table name, build function, input grain and output columns."""

    name: str
    build: Callable[[DataFrame], DataFrame]
    grain: tuple[str, ...]
    keys: StructType
    measures: StructType

    @property
    def schema(self) -> StructType:
        """The output schema: key columns followed by measure columns."""
        return StructType([*self.keys, *self.measures])


_CATEGORY_DISTRICT_KEYS = ("incident_category", "police_district")
_HOUR_WEEKDAY_KEYS = ("hour_of_day", "incident_day_of_week")
_COUNT_SCHEMA = schema_of(incident_count=BIGINT)

CATEGORIES = Report(
    "insight1_top_categories",
    top_categories,
    _CATEGORY_DISTRICT_KEYS,
    schema_of(incident_category=TEXT),
    schema_of(incident_count=BIGINT, pct=DOUBLE),
)
HOURS = Report(
    "insight2_by_hour",
    by_hour,
    _HOUR_WEEKDAY_KEYS,
    schema_of(hour_of_day=INT),
    _COUNT_SCHEMA,
)
WEEKDAYS = Report(
    "insight3_by_day_of_week",
    by_weekday,
    _HOUR_WEEKDAY_KEYS,
    schema_of(incident_day_of_week=TEXT),
    _COUNT_SCHEMA,
)
DISTRICTS = Report(
    "insight4_by_district",
    by_district,
    _CATEGORY_DISTRICT_KEYS,
    schema_of(police_district=TEXT),
    schema_of(incident_count=BIGINT, avg_lat=DOUBLE, avg_lon=DOUBLE),
)
MONTHS = Report(
    "insight5_monthly_trend",
    by_month,
    ("incident_year", "month"),
    schema_of(incident_year=INT, month=INT),
    _COUNT_SCHEMA,
)
RESOLUTIONS = Report(
    "insight6_resolution_rate",
    resolution_rates,
    _CATEGORY_DISTRICT_KEYS,
    schema_of(incident_category=TEXT),
    schema_of(total=BIGINT, resolved=BIGINT, resolution_rate_pct=DOUBLE),
)
NEIGHBORHOODS = Report(
    "insight7_top_neighborhoods",
    busiest_neighborhoods,
    ("analysis_neighborhood",),
    schema_of(neighborhood=TEXT),
    _COUNT_SCHEMA,
)
HEATMAP = Report(
    "insight8_hour_day_heatmap",
    by_hour_and_weekday,
    _HOUR_WEEKDAY_KEYS,
    schema_of(hour_of_day=INT, incident_day_of_week=TEXT),
    _COUNT_SCHEMA,
)
SUMMARY_STATS = Report(
    "summary_stats",
    headline_figures,
    _CATEGORY_DISTRICT_KEYS,
    schema_of(),
    schema_of(
        total_incidents=BIGINT, distinct_categories=BIGINT, distinct_districts=BIGINT
    ),
)

REPORTS = (
    CATEGORIES,
    HOURS,
    WEEKDAYS,
    DISTRICTS,
    MONTHS,
    RESOLUTIONS,
    NEIGHBORHOODS,
    HEATMAP,
    SUMMARY_STATS,
)


def build_reports(
    clean_df: DataFrame, reports: Iterable[Report] = REPORTS
) -> dict[str, DataFrame]:
    """Build the given reports, keyed by name, from a single scan of ``clean_df``."""
    reports = list(reports)
    return build_reports_from_aggregates(
        materialize(
            aggregate_measures(build_incident_measures(clean_df), reports), "tallies"
        ),
        reports,
    )


def aggregate_measures(
    tallies: DataFrame, reports: Sequence[Report] = REPORTS
) -> DataFrame:
    """Sum the measures at each report's grain. ``left_out`` is the grouping ID, a bitmask of the rolled-up keys."""
    grains = sorted({report.grain for report in reports})
    return tallies.groupingSets(grains, *_keys(reports)).agg(
        F.grouping_id().alias("left_out"), *_measure_sums()
    )


def merge_aggregates(agg_df: DataFrame, delta_df: DataFrame) -> DataFrame:
    """Sum two results of :func:`aggregate_measures`, dropping groups with no remaining incidents."""
    return (
        agg_df.unionByName(delta_df)
        .groupBy(agg_df.drop(*MEASURES).columns)
        .agg(*_measure_sums())
        .where("incident_count > 0")
    )


def build_reports_from_aggregates(
    agg_df: DataFrame, reports: Sequence[Report] = REPORTS
) -> dict[str, DataFrame]:
    """Build the reports, keyed by name, from a stored result of :func:`aggregate_measures` for the same reports."""
    agg_df = agg_df.withColumns(
        {name: F.col(name).cast("double") for name in ("latitudes", "longitudes")}
    )

    def filter_to_grain(grain: tuple[str, ...]) -> DataFrame:
        grouping_id = sum(
            1 << bit
            for bit, column in enumerate(reversed(_keys(reports)))
            if column not in grain
        )
        return agg_df.where(f"left_out = {grouping_id}")

    return {
        report.name: report.build(filter_to_grain(report.grain)) for report in reports
    }


def _keys(reports: Sequence[Report]) -> list[str]:
    return sorted({column for report in reports for column in report.grain})


def _measure_sums() -> list[Column]:
    return [F.sum(measure).alias(measure) for measure in MEASURES]
