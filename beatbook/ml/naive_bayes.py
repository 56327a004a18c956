"""Multinomial naive Bayes."""

import numpy as np
from pyspark.ml import Transformer
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook.ml import linear
from beatbook.ml.classifier import Classifier, Folds, Grid, GridPoint, TrainingSet
from beatbook.ml.encoding import Encoder, Scaling
from beatbook.ml.linear import FoldModels

# The value that min-max scaling assigns to a constant feature.
_CONSTANT_FEATURE_VALUE = 0.5


class MultinomialBayes(Classifier):
    """Naive Bayes with grid parameter ``smoothing``. Uses min-max scaling because features must be non-negative.

    The row count and feature sums per label are sufficient statistics, so the data is aggregated once and the model
    for every fold and smoothing value is derived from those sums.
    """

    name = "naive_bayes"
    scaling = Scaling.MIN_MAX

    def learn(self, training: TrainingSet, point: GridPoint) -> list[Transformer]:
        df, encoder = training
        by_label = encoder.transform(df).groupBy(F.expr("label + 0D").alias("label"))
        means_df = by_label.agg(
            F.count("*").alias("rows"),
            Summarizer.mean(F.col("features")).alias("features"),
        )
        return [
            *encoder.vector_stages(),
            NaiveBayes(smoothing=point["smoothing"], weightCol="rows").fit(means_df),
        ]

    def validate(self, folds: Folds, grid: Grid) -> DataFrame:
        full_encoder, fold_encoders = folds.encoders
        sums = _aggregate_feature_sums(
            linear.select_unscaled_features(folds.rows, full_encoder),
            full_encoder,
            max(fold_encoders) + 1,
        )
        models = {
            fold: _build_fold_models(
                np.delete(sums, fold, axis=0).sum(axis=0), full_encoder, encoder, grid
            )
            for fold, encoder in fold_encoders.items()
        }
        return linear.count_held_out_outcomes(folds.rows, full_encoder, models)


def _aggregate_feature_sums(
    df: DataFrame, encoder: Encoder, num_folds: int
) -> np.ndarray:
    """Sum the unscaled features by fold, label and feature index in a single aggregation."""
    num_numeric = len(encoder.spreads) + 1
    numeric_cols = df.columns[:num_numeric]
    slot_cols = df.columns[num_numeric:-2]
    grouping_sets = [
        ["fold", "label"],
        *(["fold", "label", slot_col] for slot_col in slot_cols),
    ]
    sums_df = df.groupingSets(grouping_sets, "fold", "label", *slot_cols).agg(
        F.array(*map(F.sum, numeric_cols))
    )
    sums = np.zeros((num_folds, len(encoder.labels), len(encoder.position_sources) + 1))
    for fold, label, *slot_indices, totals in sums_df.collect():
        slot = next((index for index in slot_indices if index is not None), None)
        if slot is None:
            sums[int(fold), int(label), :num_numeric] = totals
        else:
            sums[int(fold), int(label), num_numeric + int(slot)] = totals[-1]
    return sums


def _build_fold_models(
    sums: np.ndarray, full_encoder: Encoder, fold_encoder: Encoder, grid: Grid
) -> FoldModels:
    """Build one fold's naive Bayes models, expressed as linear models, from its unscaled feature ``sums``."""
    intercept_index = len(fold_encoder.spreads)
    labels = linear.map_label_indices(full_encoder, fold_encoder)
    minimums = np.array(
        [stats.low for stats in fold_encoder.spreads]
    ) - linear.get_feature_origin(full_encoder)

    # Each feature is scaled as factor * value + shift. Both are 0 for categories that the fold's encoder has not seen.
    ranges = [stats.high - stats.low for stats in fold_encoder.spreads]
    scales = [
        (1 / span, -minimum / span) if span else (0, _CONSTANT_FEATURE_VALUE)
        for span, minimum in zip(ranges, minimums, strict=True)
    ]
    for column in full_encoder.features.categorical:
        seen_scale = (
            (1, 0)
            if len(fold_encoder.counts[column]) > 1
            else (0, _CONSTANT_FEATURE_VALUE)
        )
        scales += [
            seen_scale if value in fold_encoder.counts[column] else (0, 0)
            for value in full_encoder.counts[column]
        ]
    factors, shifts = np.array(scales, float).T
    label_counts = sums[labels, intercept_index]
    feature_mask = (factors != 0) | (shifts != 0)
    scaled_sums = np.delete(sums[labels], intercept_index, axis=1) * factors + np.outer(
        label_counts, shifts
    )

    def compute_weights(smoothing: float) -> np.ndarray:
        log_likelihoods = np.log(
            (scaled_sums + smoothing)
            / ((scaled_sums + smoothing) @ feature_mask)[:, None]
        )
        log_priors = np.log(
            (label_counts + smoothing) / (label_counts + smoothing).sum()
        )
        return np.insert(
            log_likelihoods * factors,
            intercept_index,
            log_priors + log_likelihoods @ shifts,
            axis=1,
        )

    return FoldModels(
        np.array([compute_weights(point["smoothing"]) for point in grid]),
        labels,
        np.append(minimums, 1.0),
    )
