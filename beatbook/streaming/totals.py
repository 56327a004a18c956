"""Streaming jobs that incrementally maintain aggregates as their source rows are corrected."""

from abc import abstractmethod
from collections.abc import Mapping
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from beatbook.functions import epoch
from beatbook.functions.measures import is_resolved, fill_unknown, percent
from beatbook.schemas import BIGINT, DATE, DOUBLE, TEXT, alter_schema, schema_of
from beatbook.sources.scratch import cached
from beatbook.streaming.job import KeepPolicy, StreamingJob, select_rows_to_upsert

LATE_AFTER_DAYS = 7


class RunningTotalsJob(StreamingJob):
    """Maintains grouped sums over rows deduplicated by row id.

    A streaming aggregation cannot retract a row, so the job stores the current contribution of each row id. When a row
    is superseded, its old contribution is subtracted and the new one added. A batch shuffles its own rows, the group
    totals and the deltas since the last compaction; the earlier, bucketed history is only scanned.
    """

    keep: ClassVar[KeepPolicy]
    groups: ClassVar[StructType]
    # The first measure is 1 for each included row; a group is dropped when that measure sums to 0.
    measures: ClassVar[tuple[str, ...]]
    # Percentage columns stored with the totals, as column name -> (numerator measure, denominator measure).
    percentages: ClassVar[Mapping[str, tuple[str, str]]] = {}

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = alter_schema(self.groups, **dict.fromkeys(self.measures, BIGINT))
        self.totals = self._table(
            "totals",
            alter_schema(schema, **dict.fromkeys(self.percentages, DOUBLE)),
            key=None,
        )
        self.contributions = self._table(
            "contributions", alter_schema(schema, row_id=BIGINT, update_id=BIGINT)
        )

    @abstractmethod
    def contribution(self, updates_df: DataFrame) -> DataFrame:
        """Add the grouping columns and measures to ``updates_df``. Excluded rows have 0 for every measure."""

    def apply(self, batch_df: DataFrame, version: int) -> None:
        incoming_df = self.contribution(batch_df).select(
            self.contributions.schema.names
        )
        with cached(
            select_rows_to_upsert(
                incoming_df, self.contributions, version, "update_id", self.keep
            )
        ) as upserts_df:
            superseded_df = self.contributions.read(before=version, keys=upserts_df)
            retractions_df = superseded_df.withColumns(
                {measure: -F.col(measure) for measure in self.measures}
            )
            totals_df = (
                upserts_df.unionByName(retractions_df)
                .unionByName(self.totals.read(before=version), allowMissingColumns=True)
                .groupBy(self.groups.names)
                .agg(*(F.sum(measure).alias(measure) for measure in self.measures))
                .where(F.col(self.measures[0]) > 0)
                .withColumns(
                    {
                        name: percent(*measure_cols)
                        for name, measure_cols in self.percentages.items()
                    }
                )
            )
            self.contributions.upsert(upserts_df, version)
            self.totals.replace(totals_df, version)

    def read(self) -> DataFrame:
        return self.totals.read()


class DailyDistrictCountsJob(RunningTotalsJob):
    """Counts incidents and late arrivals per district and event date, using the first export of each row."""

    keep = KeepPolicy.FIRST
    groups = schema_of(incident_day=DATE, police_district=TEXT)
    measures = ("incident_count", "late_count")

    def contribution(self, updates_df: DataFrame) -> DataFrame:
        keyed_df = updates_df.withColumns(
            {
                "incident_day": epoch.millis_to_date("incident_datetime"),
                "police_district": fill_unknown("police_district"),
            }
        )
        is_included = "incident_day IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL"
        is_late = f"datediff(date(exported_at), incident_day) > {LATE_AFTER_DAYS}"
        return keyed_df.selectExpr(
            "*",
            f"bigint({is_included}) AS incident_count",
            f"if({is_included} AND {is_late}, 1L, 0L) AS late_count",
        )


class ResolutionRatesJob(RunningTotalsJob):
    """Maintains the resolution rate per category, reflecting corrections, reopened cases and category changes."""

    keep = KeepPolicy.LAST
    groups = schema_of(incident_category=TEXT)
    measures = ("total", "resolved")
    percentages = {"resolution_rate_pct": ("resolved", "total")}

    def contribution(self, updates_df: DataFrame) -> DataFrame:
        has_coordinates = F.expr("latitude IS NOT NULL AND longitude IS NOT NULL")
        resolved = has_coordinates & is_resolved()
        return updates_df.withColumns(
            {
                "total": has_coordinates.cast("bigint"),
                "resolved": resolved.cast("bigint"),
            }
        )
