"""Named streaming queries. Each processes its input as a stream in scratch space and returns the final table."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.plans.training.scoring import train_scoring_model
from beatbook.plans.training.settings import DEFAULT_SETTINGS
from beatbook.plans.warehouse.clean import read_clean
from beatbook.sources.datasets import stream_dataset
from beatbook.sources.scratch import new_scratch_path
from beatbook.streaming.tables import CleanTableJob, ScoringJob, TypedTableJob
from beatbook.streaming.totals import DailyDistrictCountsJob, ResolutionRatesJob


def _stream_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_dataset(spark, data_dir, "incident_updates")


def stream_load_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged records into the typed table as they arrive."""
    job = TypedTableJob(spark, new_scratch_path(spark, "stream"))
    return job.catch_up(stream_dataset(spark, data_dir, "incident_staging"))


def stream_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the clean table incrementally from the daily exports."""
    job = CleanTableJob(spark, new_scratch_path(spark, "stream"))
    job.seed(read_clean(spark, data_dir))
    return job.catch_up(_stream_updates(spark, data_dir))


def stream_daily_district_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per day and district, attributing late arrivals to their event date."""
    return DailyDistrictCountsJob(spark, new_scratch_path(spark, "stream")).catch_up(
        _stream_updates(spark, data_dir)
    )


def stream_resolution_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute resolution rates per category, updating them as corrections arrive."""
    return ResolutionRatesJob(spark, new_scratch_path(spark, "stream")).catch_up(
        _stream_updates(spark, data_dir)
    )


def stream_score_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then predict each incoming incident's category and flag whether it is correct."""
    model_folder = new_scratch_path(spark, "model")
    train_scoring_model(
        read_clean(spark, data_dir), DEFAULT_SETTINGS.top_n, model_folder
    )
    return ScoringJob(spark, new_scratch_path(spark, "stream"), model_folder).catch_up(
        _stream_updates(spark, data_dir)
    )
