"""Incrementally refresh published reports from monthly deliveries of new and corrected rows, without a full reload."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook.concurrency import run_concurrently
from beatbook.plans.ingest import updates
from beatbook.plans.insights import reports
from beatbook.plans.insights.job import figures_of
from beatbook.plans.warehouse.clean import clean_from_raw, sync_clean_table
from beatbook.plans.workspace import Workspace
from beatbook.schemas import DOUBLE, TEXT, schema_of
from beatbook.sources.datasets import dataset_path, read_dataset
from beatbook.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

REPORT_METRICS_SCHEMA = schema_of(
    delivery=TEXT, report=TEXT, row_key=TEXT, measure=TEXT, value=DOUBLE
)

# Every table uses the delivery month (yyyymm) as its version number. The full load is version 0.
_EXPORT_MONTH_EXPR = "year(exported_at) * 100 + month(exported_at)"


class IncrementalRefresh:
    """Incremental state for one full load: an updated copy of its rows, their aggregates, and all published metrics.

    Each delivery subtracts the replaced rows' measures and adds those of the new rows, so reports never rescan the
    table. Writes are versioned by delivery and the metrics are written last, so an interrupted run is safe to retry.
    A new full load in ``raw_dir`` gets its own separate state.
    """

    def __init__(self, workspace: Workspace, raw_dir: str):
        spark = workspace.spark
        self._database = workspace.database
        self._incidents = updates.open_incidents_table(
            spark, raw_dir, f"{workspace.root}/incremental"
        )
        aggregate_schema = reports.aggregate_measures(
            self._tallies_of(self._incidents.read(), 1)
        ).schema
        self._tallies = VersionedTable(
            spark, f"{self._incidents.folder}-tallies", aggregate_schema
        )
        self.figures = VersionedTable(
            spark, f"{self._incidents.folder}-figures", REPORT_METRICS_SCHEMA
        )

    def catch_up(self, exports: DataFrame) -> DataFrame:
        """Apply each month of ``exports`` after the last published month, and return all published metrics."""
        if self.figures.version() is None:
            self._tallies.replace(
                reports.aggregate_measures(
                    self._tallies_of(self._incidents.read(before=1), 1)
                ),
                0,
            )
            self._publish("initial", 0)
        for (month,) in sorted(
            exports.selectExpr(_EXPORT_MONTH_EXPR).distinct().collect()
        ):
            if month > self.figures.version():
                self._apply(exports.where(f"{_EXPORT_MONTH_EXPR} = {month}"), month)
                self._publish("{:04d}-{:02d}".format(*divmod(month, 100)), month)
        return self.figures.read()

    def _apply(self, delivery_df: DataFrame, version: int) -> None:
        updates.merge_latest(self._incidents, delivery_df, version)
        retractions = self._tallies_of(
            self._incidents.read(before=version, keys=delivery_df), -1
        )
        additions = self._tallies_of(
            self._incidents.read(before=version + 1, keys=delivery_df), 1
        )
        delta_df = reports.aggregate_measures(retractions.union(additions))
        self._tallies.replace(
            reports.merge_aggregates(self._tallies.read(before=version), delta_df),
            version,
        )

    def _publish(self, delivery_label: str, version: int) -> None:
        database = self._database
        tables = reports.build_reports_from_aggregates(
            self._tallies.read(before=version + 1)
        )
        write_tasks = (
            lambda name=name, df=df: database.replace_table(name, df)
            for name, df in tables.items()
        )
        run_concurrently(
            database.spark,
            lambda: sync_clean_table(database, self._incidents),
            *write_tasks,
        )
        metrics_df = figures_of({name: database.read(name) for name in tables})
        self.figures.append(
            metrics_df.withColumn("delivery", F.lit(delivery_label)).coalesce(1),
            version,
        )
        log.info("published delivery %s", delivery_label)

    @staticmethod
    def _tallies_of(incidents: DataFrame, sign: int) -> DataFrame:
        """Return signed incident measures. Coordinates are cast to decimal so retractions leave no rounding error."""
        measures_df = reports.build_incident_measures(clean_from_raw(incidents))
        decimal_df = measures_df.withColumns(
            {
                name: F.col(name).cast("decimal(38, 20)")
                for name in ("latitudes", "longitudes")
            }
        )
        return (
            decimal_df
            if sign > 0
            else decimal_df.withColumns(
                {name: -F.col(name) for name in reports.MEASURES}
            )
        )


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all report metrics as published after the full load and after each month of exports."""
    refresh = IncrementalRefresh(
        Workspace.scratch(spark), dataset_path(data_dir, "incidents_raw")
    )
    return refresh.catch_up(read_dataset(spark, data_dir, "incident_updates"))
