"""Compare the encoder and the grid searches that reuse computation against individually fitted Spark ML stages."""

import json
from random import Random

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVC, NaiveBayes
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import (
    MinMaxScaler,
    OneHotEncoder,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from beatbook.ml import forest
from beatbook.ml.classifier import (
    PREDICTED_COLUMN,
    TRIAL_COLUMNS,
    Classifier,
    Folds,
    build_param_grid,
    save_model,
)
from beatbook.ml.encoding import FeatureSet, Scaling, fit_encoder, fit_fold_encoders
from beatbook.ml.evaluation import count_outcomes, compute_model_metrics
from beatbook.ml.linear_svc import LinearSvc
from beatbook.ml.naive_bayes import MultinomialBayes
from beatbook.sources.scratch import materialize
from tests.builders import create_df
from tests.compare import assert_same_rows, collect_dicts, collect_tuples

FEATURES = FeatureSet(
    numeric=("x", "y", "constant"), categorical=("area",), label="kind"
)
SCHEMA = "id int, x double, y double, constant int, area string, kind string, fold int"


@pytest.fixture(scope="module")
def rows(spark):
    """Return three overlapping Gaussian clusters far from the origin, with a constant feature and a single-row area."""
    rng = Random(1)
    centers = {"a": (37.0, -122.0), "b": (37.3, -122.0), "c": (37.0, -122.3)}
    points = [
        (
            n,
            *(rng.gauss(c, 0.08) for c in centers[label]),
            5,
            rng.choice("pqr") if n else "lone",
            label,
            n % 3,
        )
        for n, label in enumerate(rng.choices("abc", (3, 2, 1), k=450))
    ]
    return materialize(create_df(spark, points, SCHEMA).coalesce(2), "points")


def collect_matrix(df, column) -> np.ndarray:
    return np.array(
        [vector for _, vector in sorted(collect_tuples(df.select("id", column)))]
    )


def collect_feature_vectors(df) -> np.ndarray:
    return collect_matrix(df, vector_to_array("features"))


@pytest.mark.parametrize(
    ("scaling", "scaler"),
    [(Scaling.STANDARD, StandardScaler), (Scaling.MIN_MAX, MinMaxScaler)],
)
def test_encoder_matches_spark_ml_pipeline(rows, scaling, scaler):
    stages = [
        StringIndexer(
            inputCols=["area", "kind"],
            outputCols=["index", "label"],
            handleInvalid="keep",
        ),
        OneHotEncoder(inputCol="index", outputCol="slots"),
        VectorAssembler(inputCols=[*FEATURES.numeric, "slots"], outputCol="unscaled"),
        scaler(inputCol="unscaled", outputCol="features"),
    ]
    expected_df = Pipeline(stages=stages).fit(rows).transform(rows)
    actual_df = fit_encoder(rows, FEATURES, scaling).transform(rows)
    assert collect_feature_vectors(actual_df) == pytest.approx(
        collect_feature_vectors(expected_df), rel=1e-9
    )
    assert (
        collect_matrix(actual_df, "label") == collect_matrix(expected_df, "label")
    ).all()


def test_encoder_handles_unseen_out_of_range_and_null_values(spark):
    train_df = create_df(
        spark, [(1, 0.0, 0.0, 5, "p", "a", 0), (2, 2.0, 4.0, 5, "q", "a", 0)], SCHEMA
    )
    test_df = create_df(
        spark,
        [(3, -1.0, 8.0, 9, "unseen", "z", 0), (4, None, 1.0, 5, "p", "a", 0)],
        SCHEMA,
    )
    encoded_df = fit_encoder(train_df, FEATURES, Scaling.MIN_MAX).transform(test_df)
    assert collect_tuples(
        encoded_df.select("id", vector_to_array("features"), "label")
    ) == [(3, [0.0, 2.0, 0.5, 0.0, 0.0], 1)]


def test_fold_encoders_do_not_leak_validation_data(rows):
    encoders = fit_fold_encoders(rows, FEATURES, Scaling.STANDARD).without
    fold_stats = [
        (fold, encoder.row_count, "lone" in encoder.counts["area"])
        for fold, encoder in encoders.items()
    ]
    assert fold_stats == [(0, 300, False), (1, 300, True), (2, 300, True)]
    reference_encoder = fit_encoder(rows.where("fold != 1"), FEATURES, Scaling.STANDARD)
    assert collect_feature_vectors(encoders[1].transform(rows)) == pytest.approx(
        collect_feature_vectors(reference_encoder.transform(rows)), rel=1e-9
    )


def test_high_cardinality_feature_is_sparsely_encoded_and_learnable(spark):
    df = spark.range(0, 40_002, 1, 2).selectExpr(
        "id",
        "id % 7 AS x",
        "id % 5 AS y",
        "5 AS constant",
        "string(id DIV 2) AS area",
        "string(id DIV 2 % 2) AS kind",
    )
    (vector,) = (
        fit_encoder(df, FEATURES, Scaling.STANDARD)
        .transform(df.where("id = 3"))
        .select("features")
        .first()
    )
    assert (vector.size, len(vector.indices)) == (3 + 20_001, 3)
    model = LinearSvc().fit(
        df, FEATURES, {"reg_param": 0.1, "max_iter": 5, "tol": 0.01}
    )
    assert model.transform(df).where(f"kind != {PREDICTED_COLUMN}").isEmpty()


def test_metrics_match_spark_ml_evaluator(spark):
    rng = Random(2)
    label_prediction_pairs = [
        (rng.randrange(4), rng.randrange(1, 6)) for _ in range(99)
    ]
    predictions_df = create_df(
        spark, label_prediction_pairs, "label int, prediction double"
    )
    actual = compute_model_metrics(count_outcomes(predictions_df, []), []).first()
    for name, metric in (("accuracy", "accuracy"), ("weighted_f1", "weightedFMeasure")):
        assert actual[name] == pytest.approx(
            MulticlassClassificationEvaluator(metricName=metric).evaluate(
                predictions_df
            )
        )


def test_naive_bayes_on_label_means_matches_fit_on_all_rows(rows):
    training_data = MultinomialBayes().prepare(rows, FEATURES)
    actual = MultinomialBayes().learn(training_data, {"smoothing": 1.5})[-1]
    expected = NaiveBayes(smoothing=1.5).fit(training_data.encoder.transform(rows))
    assert actual.theta.toArray() == pytest.approx(expected.theta.toArray())
    assert actual.pi.toArray() == pytest.approx(expected.pi.toArray())


@pytest.mark.parametrize(
    ("classifier", "grid"),
    [
        (MultinomialBayes(), build_param_grid(smoothing=(0.1, 500.0))),
        (
            LinearSvc(),
            build_param_grid(reg_param=(0.01, 5.0), max_iter=(1, 4), tol=(0.001,)),
        ),
        (
            forest.RandomForest(seed=1),
            build_param_grid(num_trees=(6, 2), max_depth=(4, 1), max_bins=(16,)),
        ),
    ],
    ids=["naive_bayes", "linear_svc", "random_forest"],
)
def test_grid_search_metrics_match_separate_fits(rows, classifier, grid):
    two_fold_df = rows.where("fold < 2")
    folds = Folds(
        two_fold_df, fit_fold_encoders(two_fold_df, FEATURES, classifier.scaling)
    )
    actual_df = classifier.validate(folds, grid)
    expected_df = Classifier.validate(classifier, folds, grid)
    assert_same_rows(
        collect_dicts(compute_model_metrics(actual_df, TRIAL_COLUMNS)),
        collect_dicts(compute_model_metrics(expected_df, TRIAL_COLUMNS)),
    )


@pytest.mark.parametrize("categorical", [(), ("area",), ("area", "side")])
def test_linear_svc_objective_matches_spark_ml_estimator(rows, categorical):
    rows = rows.withColumn("side", F.expr("string(x > 37.2)"))
    training_data = LinearSvc().prepare(
        rows, FEATURES._replace(categorical=categorical)
    )
    encoded_df = training_data.encoder.transform(rows)
    features = collect_feature_vectors(encoded_df)
    signed_labels = np.where(collect_matrix(encoded_df, "label") == 1, 1, -1)

    def compute_objective(margins: np.ndarray) -> float:
        coefficients = np.linalg.lstsq(
            features - features.mean(axis=0), margins - margins.mean(), rcond=1e-9
        )[0]
        return (
            np.maximum(0, 1 - signed_labels * margins).mean()
            + 0.1 / 2 * coefficients @ coefficients
        )

    predictions_df = (
        LinearSvc()
        .fit_prepared(training_data, {"reg_param": 0.1, "max_iter": 100, "tol": 0.001})
        .transform(rows)
    )
    reference_model = LinearSVC(regParam=0.1, maxIter=30).fit(
        encoded_df.withColumn("label", F.expr("double(label = 1)"))
    )
    expected = compute_objective(
        features @ reference_model.coefficients.toArray() + reference_model.intercept
    )
    assert compute_objective(
        collect_matrix(predictions_df, F.col("margins")[1])
    ) == pytest.approx(expected, rel=0.01)


@pytest.mark.parametrize(
    ("classifier", "point"),
    [
        (forest.RandomForest(seed=1), {"num_trees": 2, "max_depth": 2, "max_bins": 8}),
        (LinearSvc(), {"reg_param": 0.01, "max_iter": 2, "tol": 0.01}),
        (MultinomialBayes(), {"smoothing": 1.0}),
    ],
    ids=["random_forest", "linear_svc", "naive_bayes"],
)
def test_saved_model_loads_and_predicts_in_jvm_without_python(
    spark, rows, tmp_path, classifier, point
):
    save_model(classifier.fit(rows, FEATURES, point), str(tmp_path / "model"))
    class_names = [
        json.loads(file.read_text())["class"]
        for file in tmp_path.glob("model/**/metadata/part-*")
    ]
    assert class_names and all(
        name.startswith("org.apache.spark.ml.") for name in class_names
    )

    test_df = create_df(
        spark,
        [(-50.0, 900.0, 6, "unseen")],
        "x double, y double, constant int, area string",
    )
    jvm_model = spark._jvm.org.apache.spark.ml.PipelineModel.load(
        str(tmp_path / "model")
    )
    assert jvm_model.transform(test_df._jdf).first().getAs(PREDICTED_COLUMN) in "abc"
