"""Named queries on daily incident volume."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.plans.demand import volume
from beatbook.plans.warehouse.clean import read_clean
from beatbook.sources.scratch import materialize


def forecast_district_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast incidents per district and shift for the next four weeks, with a backtest on the last four weeks."""
    forecasts = materialize(
        volume.forecast(volume.count_incidents_by_shift(read_clean(spark, data_dir))),
        "forecasts",
    )
    volume.report_backtest(forecasts)
    return forecasts.drop("yardstick")


def unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag surges and dips in each district's daily volume relative to its baseline for that weekday."""
    return volume.score_daily_anomalies(
        volume.count_incidents_by_shift(read_clean(spark, data_dir))
    )
