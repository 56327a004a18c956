"""Named feature and model queries, all with the default training settings. Models are stored in scratch space."""

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook.ml.classifier import save_model
from beatbook.ml.encoding import Scaling, fit_encoder
from beatbook.ml.forest import RandomForest
from beatbook.ml.linear_svc import LinearSvc
from beatbook.ml.naive_bayes import MultinomialBayes
from beatbook.plans.training import features, oversampling, scoring
from beatbook.plans.training.settings import DEFAULT_SETTINGS
from beatbook.plans.warehouse.clean import read_clean
from beatbook.sources.datasets import read_dataset
from beatbook.sources.scratch import materialize, new_scratch_path


def _read_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.build_model_inputs(read_clean(spark, data_dir))


def _read_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.materialize_examples(read_clean(spark, data_dir), DEFAULT_SETTINGS)


def _build_scaled_vectors(labeled_df: DataFrame, scaling: Scaling) -> DataFrame:
    encoder = fit_encoder(labeled_df, features.STANDARD_FEATURES, scaling)
    return encoder.transform(labeled_df).select(
        "row_id", "label", vector_to_array("features").alias("features")
    )


def _load_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    model_path = new_scratch_path(spark, "model")
    scoring.train_scoring_model(
        read_clean(spark, data_dir), DEFAULT_SETTINGS.top_n, model_path
    )
    return PipelineModel.load(model_path)


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident's time, location and district features, labeled with its category or 'Other'."""
    return features.with_labels(_read_inputs(spark, data_dir), DEFAULT_SETTINGS.top_n)


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution after grouping rare categories into 'Other'."""
    return features.compute_label_shares(
        _read_inputs(spark, data_dir), DEFAULT_SETTINGS.top_n
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign feature rows to a deterministic 70/30 train/test split, and each training row to one of five folds."""
    return features.assign_splits(
        _read_inputs(spark, data_dir), DEFAULT_SETTINGS
    ).select("row_id", "split", "fold")


def district_and_label_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vocabularies that map districts and labels to numeric indexes."""
    return features.build_vocabulary_table(
        _read_inputs(spark, data_dir), DEFAULT_SETTINGS.top_n
    )


def feature_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of each numeric feature by label."""
    return features.describe_by_label(feature_rows(spark, data_dir))


def standard_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature vectors scaled to unit standard deviation, as used by the random forest and linear SVC."""
    return _build_scaled_vectors(feature_rows(spark, data_dir), Scaling.STANDARD)


def minmax_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature vectors scaled to [0, 1], as used by naive Bayes."""
    return _build_scaled_vectors(feature_rows(spark, data_dir), Scaling.MIN_MAX)


def encode_new_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an encoder on the stored incidents, save and reload it, then encode the newly exported rows."""
    encoder_path = new_scratch_path(spark, "encoder")
    encoder = fit_encoder(
        feature_rows(spark, data_dir), features.STANDARD_FEATURES, Scaling.STANDARD
    )
    save_model(PipelineModel(encoder.vector_stages()), encoder_path)
    return scoring.encode_exports(
        PipelineModel.load(encoder_path),
        read_dataset(spark, data_dir, "incident_updates"),
    )


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the category of newly exported rows with a saved and reloaded model."""
    updates_df = read_dataset(spark, data_dir, "incident_updates")
    return scoring.score_exports(_load_model(spark, data_dir), updates_df).drop(
        "actual_category", "correct"
    )


def monthly_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the saved model on each month's new incidents to show when it needs retraining."""
    updates_df, existing_df = (
        read_dataset(spark, data_dir, name)
        for name in ("incident_updates", "incidents_raw")
    )
    return scoring.evaluate_by_export_month(
        _load_model(spark, data_dir), updates_df, existing_df
    )


def synthetic_minority_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic rows that balance the classes by interpolating between minority-class nearest neighbors."""
    return oversampling.generate_synthetic_rows(
        feature_rows(spark, data_dir), DEFAULT_SETTINGS.seed
    )
