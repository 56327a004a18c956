"""Streaming jobs that incrementally maintain row-level tables."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook import schemas
from beatbook.plans.ingest.rules import validate_records
from beatbook.plans.training.scoring import score_exports
from beatbook.plans.warehouse.clean import IS_CLEAN, convert_to_clean_schema
from beatbook.schemas import BIGINT, BOOLEAN, TEXT
from beatbook.sources.scratch import cached
from beatbook.streaming.job import KeepPolicy, StreamingJob, select_rows_to_upsert


class TypedTableJob(StreamingJob):
    """Loads staged records, keeping the lowest-numbered valid record per row id regardless of arrival order."""

    input_schema = schemas.STAGING

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.typed = self._table(
            "typed", schemas.alter_schema(schemas.TYPED, record_no=BIGINT)
        )
        self.quarantine = self._table(
            "quarantine",
            schemas.alter_schema(schemas.STAGING, reason=TEXT),
            key="record_no",
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        validated_df = validate_records(
            batch_df, "record_no", F.expr("struct(*) AS staged")
        )
        with cached(
            validated_df.withColumn(
                "staged", F.expr("if(reason IS NULL, NULL, staged)")
            )
        ) as records_df:
            self.quarantine.upsert(
                records_df.where("reason IS NOT NULL").select("staged.*", "reason"),
                version,
            )
            valid_df = records_df.where("reason IS NULL").drop("staged", "reason")
            self.typed.upsert(
                select_rows_to_upsert(
                    valid_df, self.typed, version, "record_no", KeepPolicy.FIRST
                ),
                version,
            )

    def read(self) -> DataFrame:
        return self.typed.read()


class CleanTableJob(StreamingJob):
    """Upserts daily exports into the clean table, keeping the version of each row with the highest update id.

    A correction that removes the coordinates deletes the row. The delete is stored as a tombstone with its update id,
    so that an older export arriving out of order cannot restore the row.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.clean = self._table(
            "clean",
            schemas.alter_schema(schemas.CLEAN, update_id=BIGINT, deleted=BOOLEAN),
        )

    def seed(self, clean_df: DataFrame) -> None:
        """Initialize the table with ``clean_df``. Does nothing if the table already has a commit."""
        self.clean.replace(
            clean_df.selectExpr("*", "bigint(NULL) AS update_id", "false AS deleted"),
            version=0,
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        upserts_df = select_rows_to_upsert(
            batch_df, self.clean, version, "update_id", KeepPolicy.LAST
        )
        self.clean.upsert(
            convert_to_clean_schema(upserts_df).withColumn(
                "deleted", ~F.expr(IS_CLEAN)
            ),
            version,
        )

    def read(self) -> DataFrame:
        return self.clean.read().where("NOT deleted").drop("deleted")


class ScoringJob(StreamingJob):
    """Predicts the category of each export row once, with a model that is loaded when the job is created."""

    def __init__(self, spark: SparkSession, folder: str, model_folder: str):
        super().__init__(spark, folder)
        self.model = PipelineModel.load(model_folder)
        prediction_schema = schemas.schema_of(
            update_id=BIGINT,
            row_id=BIGINT,
            actual_category=TEXT,
            predicted_category=TEXT,
            correct=BOOLEAN,
        )
        self.predictions = self._table(
            "predictions", prediction_schema, key="update_id"
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        existing_df = self.predictions.read(before=version, keys=batch_df)
        self.predictions.append(
            score_exports(self.model, batch_df).join(
                existing_df, "update_id", "left_anti"
            ),
            version,
        )

    def read(self) -> DataFrame:
        return self.predictions.read()
