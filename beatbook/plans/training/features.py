"""Feature engineering, labelling and summary statistics for the training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatbook.functions import epoch
from beatbook.functions.measures import fill_unknown
from beatbook.ml.encoding import FeatureSet
from beatbook.operators.ranking import with_row_number, get_top_n
from beatbook.operators.sampling import with_split
from beatbook.plans.training.settings import TrainingSettings
from beatbook.sources.scratch import materialize

LABEL = "label_raw"

# The label shared by all categories outside the top N.
OTHER = "Other"

# Subcategory, code and description are excluded to avoid target leakage.
STANDARD_FEATURES = FeatureSet(
    numeric=("hour", "day_of_week", "month", "year", "latitude", "longitude"),
    categorical=("police_district",),
    label=LABEL,
)
EXTENDED_FEATURES = FeatureSet(
    numeric=(*STANDARD_FEATURES.numeric, "latitude * hour"),
    categorical=(*STANDARD_FEATURES.categorical, "analysis_neighborhood"),
    label=LABEL,
)


def build_model_inputs(
    incidents: DataFrame, *extra_cols: str, features: FeatureSet = STANDARD_FEATURES
) -> DataFrame:
    """Build the feature columns for incidents that have a datetime and coordinates. Expects the clean schema."""
    return incidents.dropna(
        subset=["incident_datetime", "latitude", "longitude"]
    ).select(
        *extra_cols,
        "row_id",
        "incident_category",
        F.expr("hour(incident_datetime) AS hour"),
        F.expr("dayofweek(incident_datetime) AS day_of_week"),
        F.expr("month(incident_datetime) AS month"),
        F.expr("incident_year AS year"),
        "latitude",
        "longitude",
        *(fill_unknown(column).alias(column) for column in features.categorical),
    )


def build_export_inputs(updates: DataFrame, *extra_cols: str) -> DataFrame:
    """Build the feature columns for each export row, deduplicating redelivered rows."""
    timestamped_df = updates.withColumn(
        "incident_datetime", epoch.millis_to_timestamp_seconds("incident_datetime")
    )
    return build_model_inputs(timestamped_df, "update_id", *extra_cols).distinct()


def with_labels(inputs: DataFrame, top_n: int) -> DataFrame:
    """Add the label: the category if it is among the ``top_n`` most frequent in ``inputs``, otherwise 'Other'."""
    return inputs.withColumn(
        LABEL, _build_label_column(inputs.groupBy("incident_category").count(), top_n)
    )


def _build_label_column(category_counts: DataFrame, top_n: int) -> Column:
    """Build the label expression, collecting the ``top_n`` categories once so later passes do not recompute them."""
    top_categories = get_top_n(
        category_counts, "count", "incident_category", top_n
    ).collect()
    return category_or_other([row.incident_category for row in top_categories])


def category_or_other(labels: list[str]) -> Column:
    """Return the category if it is one of ``labels``, otherwise 'Other'."""
    category = F.col("incident_category")
    return F.when(category.isin(labels), category).otherwise(OTHER)


def assign_splits(df: DataFrame, settings: TrainingSettings) -> DataFrame:
    """Add each row's ``split`` and ``fold``."""
    return with_split(
        df,
        "row_id",
        train_ratio=settings.train_ratio,
        folds=settings.folds,
        seed=settings.seed,
    )


def materialize_examples(
    clean_df: DataFrame,
    settings: TrainingSettings,
    features: FeatureSet = STANDARD_FEATURES,
) -> DataFrame:
    """Label and split the feature rows, then materialize them to scratch since training reads them many times."""
    labelled_df = with_labels(
        build_model_inputs(clean_df, features=features), settings.top_n
    )
    return materialize(
        assign_splits(labelled_df, settings).drop("incident_category"), "examples"
    )


def get_train_split(examples: DataFrame) -> DataFrame:
    """Return the training set."""
    return examples.where("split = 'train'")


def get_test_split(examples: DataFrame) -> DataFrame:
    """Return the test set."""
    return examples.where("split = 'test'")


def sort_for_cache_locality(examples: DataFrame) -> DataFrame:
    """Sort each partition by location and hour, so consecutive rows follow tree paths that stay in the CPU cache."""
    return examples.sortWithinPartitions(
        "police_district", "latitude", "longitude", "hour"
    )


def compute_label_shares(inputs: DataFrame, top_n: int) -> DataFrame:
    """Return each label's row count, its share of all rows and the number of categories mapped to it."""
    label_counts = (
        _count_with_labels(inputs, top_n)
        .groupBy(LABEL)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("category_count"))
    )
    share = F.col("row_count") / label_counts.agg(F.sum("row_count")).scalar()
    return label_counts.select(
        LABEL, "row_count", share.alias("share"), "category_count"
    )


def build_vocabulary_table(inputs: DataFrame, top_n: int) -> DataFrame:
    """Return the index an encoder fitted on ``inputs`` gives each district and label: from 0, most frequent first."""
    values = _count_with_labels(inputs, top_n, "police_district").unpivot(
        "count", ["police_district", LABEL], "vocabulary", "value"
    )
    counts = values.groupBy("vocabulary", "value").agg(
        F.sum("count").alias("row_count")
    )
    indexed_df = with_row_number(
        counts, ["vocabulary"], [F.desc("row_count"), "value"], "value_index"
    )
    return indexed_df.withColumn("value_index", F.expr("int(value_index - 1)"))


def _count_with_labels(inputs: DataFrame, top_n: int, *keys: str) -> DataFrame:
    """Count rows by category and ``keys``, adding the label after aggregation to avoid a second scan."""
    counts = materialize(
        inputs.groupBy("incident_category", *keys).count(), "category-counts"
    )
    category_counts = counts.groupBy("incident_category").agg(
        F.sum("count").alias("count")
    )
    return counts.withColumn(LABEL, _build_label_column(category_counts, top_n))


def describe_by_label(df: DataFrame) -> DataFrame:
    """Compute the mean, sample standard deviation, minimum and maximum of each numeric feature per label."""
    summary_exprs = ", ".join(
        f"struct('{name}' AS feature, count(*) AS row_count, avg({name}) AS mean_value, stddev({name}) AS std_value,"
        f" double(min({name})) AS min_value, double(max({name})) AS max_value)"
        for name in STANDARD_FEATURES.numeric
    )
    return (
        df.groupBy(LABEL)
        .agg(F.expr(f"array({summary_exprs}) AS summaries"))
        .select(LABEL, F.inline("summaries"))
    )
