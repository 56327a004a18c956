"""Apply encoders and models fitted on stored incidents to newly exported incidents."""

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook.functions.measures import period_label
from beatbook.ml.classifier import PREDICTED_COLUMN, get_labels, save_model
from beatbook.ml.encoding import get_known_values, slot_column
from beatbook.ml.evaluation import count_outcomes, compute_model_metrics
from beatbook.ml.naive_bayes import MultinomialBayes
from beatbook.operators.versions import first_per_key
from beatbook.plans.training.features import (
    STANDARD_FEATURES,
    category_or_other,
    build_export_inputs,
    build_model_inputs,
    with_labels,
)

SCORING_SMOOTHING = 1.5

_SCORED_COLUMNS = "row_id incident_category incident_datetime incident_year latitude longitude police_district".split()


def train_scoring_model(clean_df: DataFrame, top_n: int, model_path: str) -> None:
    """Fit naive Bayes on all incidents, with no holdout set, and overwrite the model at ``model_path``."""
    labeled_df = with_labels(build_model_inputs(clean_df), top_n)
    save_model(
        MultinomialBayes().fit(
            labeled_df, STANDARD_FEATURES, {"smoothing": SCORING_SMOOTHING}
        ),
        model_path,
    )


def encode_exports(encoder: PipelineModel, updates_df: DataFrame) -> DataFrame:
    """Encode each exported row as a feature vector and flag districts the encoder has not seen."""
    known_districts = get_known_values(encoder, "police_district")
    is_unseen = (
        F.col(slot_column("police_district")) == len(known_districts)
        if known_districts
        else F.lit(True)
    )
    return encoder.transform(build_export_inputs(updates_df)).select(
        "update_id",
        "row_id",
        is_unseen.alias("unseen_district"),
        vector_to_array("features").alias("features"),
    )


def score_exports(
    model: PipelineModel, updates_df: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Return each exported row's predicted category, its actual category as a model label, and whether they match.

    ``probability`` is the probability of the predicted class. It is null for models that only output margins.
    """
    scored_df = model.transform(build_export_inputs(updates_df, *passthrough_columns))
    actual_category = category_or_other(get_labels(model))
    probability = (
        F.array_max(vector_to_array("probability"))
        if "probability" in scored_df.columns
        else F.lit(None)
    )
    return scored_df.select(
        "update_id",
        "row_id",
        actual_category.alias("actual_category"),
        PREDICTED_COLUMN,
        (actual_category == F.col(PREDICTED_COLUMN)).alias("correct"),
        probability.cast("double").alias("probability"),
        *passthrough_columns,
    )


def evaluate_by_export_month(
    model: PipelineModel, updates_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Compute accuracy, weighted F1 and the majority-class baseline for each month's new incidents.

    Incidents are deduplicated to their first export. Updates to incidents in ``existing_df`` are excluded to avoid
    data leakage, since the model was trained on those incidents.
    """
    month_keys = ["year", "month"]
    deduped_df = first_per_key(
        updates_df.select("update_id", "exported_at", *_SCORED_COLUMNS),
        "row_id",
        "update_id",
    )
    scored_df = score_exports(
        model, deduped_df.join(existing_df, "row_id", "left_anti"), "exported_at"
    ).selectExpr(
        "year(exported_at) AS year",
        "month(exported_at) AS month",
        "actual_category AS label",
        f"{PREDICTED_COLUMN} AS prediction",
    )
    metrics_df = compute_model_metrics(
        count_outcomes(scored_df, month_keys), month_keys
    )
    return metrics_df.select(
        period_label(*month_keys).alias("period"), *metrics_df.drop(*month_keys).columns
    )
