"""Tests for model queries on the sample data: output columns and test-set scores against a majority-class baseline."""

import json
import statistics
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from beatbook.ml.classifier import PREDICTED_COLUMN
from beatbook.plans.training import features, queries
from beatbook.plans.training.oversampling import generate_synthetic_rows
from beatbook.plans.training.settings import DEFAULT_SETTINGS, TrainingSettings
from beatbook.plans.warehouse.clean import read_clean
from tests.builders import incident, write_data_dir
from tests.compare import assert_same_rows, collect_dicts

# Minimum weighted F1 gain over the majority-class baseline for each model family.
MIN_F1_GAINS = {"random_forest": 0.15, "linear_svc": 0.05, "naive_bayes": 0.1}


def weighted_f1(pairs: list[tuple]) -> float:
    actual_counts = Counter(label for label, _ in pairs)
    predicted_counts = Counter(pred for _, pred in pairs)
    true_positives = Counter(label for label, pred in pairs if label == pred)
    return sum(
        2 * true_positives[label] / (support + predicted_counts[label]) * support
        for label, support in actual_counts.items()
    ) / len(pairs)


def get_test_label_pairs(
    rows: list[dict], prediction_col: str = PREDICTED_COLUMN
) -> list[tuple]:
    return [
        (row["actual_category"], row[prediction_col])
        for row in rows
        if row["split"] == "test"
    ]


def f1_gain_over_baseline(
    rows: list[dict], prediction_col: str = PREDICTED_COLUMN
) -> float:
    majority_label = statistics.mode(
        row["actual_category"] for row in rows if row["split"] == "train"
    )
    pairs = get_test_label_pairs(rows, prediction_col)
    return weighted_f1(pairs) - weighted_f1(
        [(label, majority_label) for label, _ in pairs]
    )


def test_synthetic_rows_interpolate_nearest_neighbors_and_balance_classes(
    spark, small_data
):
    labelled_df = queries.feature_rows(spark, small_data)
    duplicates_df = labelled_df.where("row_id % 40 = 0")
    duplicates_df = duplicates_df.withColumn(
        "row_id", F.expr("explode(sequence(-8 * row_id, 7 - 8 * row_id))")
    )
    labelled_df = labelled_df.union(duplicates_df)
    rows = {row["row_id"]: row for row in collect_dicts(labelled_df)}
    numeric_cols = features.STANDARD_FEATURES.numeric
    vectors = {
        row_id: np.array([row[name] for name in numeric_cols], float)
        for row_id, row in rows.items()
    }
    stddevs = np.std(list(vectors.values()), axis=0, ddof=1)
    label_counts = Counter(row["label_raw"] for row in rows.values())
    vectors_by_label = {
        label: np.array(
            [vectors[row_id] for row_id in rows if rows[row_id]["label_raw"] == label]
        )
        for label in label_counts
    }

    synthetic_rows = collect_dicts(generate_synthetic_rows(labelled_df, 42))
    assert set(
        (label_counts + Counter(row["label_raw"] for row in synthetic_rows)).values()
    ) == {max(label_counts.values())}
    for row in synthetic_rows:
        source = vectors[row["row_id"]]
        neighbor = vectors[row["neighbor_id"]]
        assert (
            row["neighbor_id"] != row["row_id"]
            and rows[row["neighbor_id"]]["label_raw"] == row["label_raw"]
        )
        assert [row[name] for name in numeric_cols] == pytest.approx(
            source + row["gap"] * (neighbor - source)
        )
        fifth_neighbor_distance = np.sort(
            np.linalg.norm(
                (vectors_by_label[row["label_raw"]] - source) / stddevs, axis=1
            )
        )[5]
        assert (
            np.linalg.norm((neighbor - source) / stddevs)
            <= fifth_neighbor_distance + 1e-9
        )

    samples_per_source = Counter(row["row_id"] for row in synthetic_rows)
    assert all(
        np.ptp(
            [
                samples_per_source[row_id]
                for row_id in rows
                if rows[row_id]["label_raw"] == label
            ]
        )
        <= 1
        for label in label_counts
    )
    assert (
        np.abs(
            np.sort([row["gap"] for row in synthetic_rows])
            - np.linspace(0, 1, len(synthetic_rows))
        ).max()
        < 2.5 / len(synthetic_rows) ** 0.5
    )
    assert_same_rows(
        collect_dicts(generate_synthetic_rows(labelled_df.repartition(5), 42)),
        synthetic_rows,
    )


def test_rare_class_uses_only_same_class_neighbors(spark, tmp_path):
    labels = "a" * 40 + "b" * 10 + "c" * 2
    rows = [
        incident(n, incident_category=label, latitude=37.5 + n / 100)
        for n, label in enumerate(labels)
    ]
    synthetic_rows = collect_dicts(
        queries.synthetic_minority_rows(
            spark, write_data_dir(tmp_path, incidents_raw=rows)
        )
    )
    assert Counter(
        (row["label_raw"], labels[row["neighbor_id"]]) for row in synthetic_rows
    ) == {("b", "b"): 30, ("c", "c"): 38}


def test_default_grids_are_complete_and_invalid_settings_are_rejected():
    assert [len(grid) for grid in DEFAULT_SETTINGS.grids.values()] == [27, 27, 5]
    with pytest.raises(ValueError, match="two folds"):
        TrainingSettings(folds=1)
