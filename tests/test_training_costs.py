"""Tests for tree ensemble training costs on synthetic incidents: concurrent fits, checkpoints and models per task."""

import pytest

from beatbook.concurrency import DEFAULT_CONCURRENCY, map_concurrently
from beatbook.ml import forest, trees
from beatbook.ml.encoding import FeatureSet
from beatbook.plans.training import features
from beatbook.plans.training.settings import DEFAULT_SETTINGS
from beatbook.plans.warehouse.clean import read_clean
from tests.builders import incident, write_data_dir

SMALL_FOREST_PARAMS = {"num_trees": 2, "max_depth": 2, "max_bins": 8}


@pytest.fixture(scope="module")
def examples(spark, tmp_path_factory):
    rows = [
        incident(n, incident_category="xy"[n % 2], latitude=37.5 + n * 37 % 100 / 1_000)
        for n in range(200)
    ]
    clean_df = read_clean(
        spark, write_data_dir(tmp_path_factory.mktemp("examples"), incidents_raw=rows)
    )
    return features.materialize_examples(
        clean_df, DEFAULT_SETTINGS, features.EXTENDED_FEATURES
    )


def spy_on_fit_queues(monkeypatch, module) -> list[tuple[int, int]]:
    """Record the number of fits and the concurrency limit for each ``map_concurrently`` call in ``module``."""
    calls = []

    def spy(spark, job, items, limit=DEFAULT_CONCURRENCY):
        items = list(items)
        calls.append((len(items), limit))
        return map_concurrently(spark, job, items, limit)

    monkeypatch.setattr(module, "map_concurrently", spy)
    return calls


def test_tree_size_estimate_includes_pruned_leaves(spark):
    feature_exprs = ("xxhash64(id) % 100 AS x", "xxhash64(id, 1) % 100 AS y")
    df = spark.range(0, 20_000, 1, 1).selectExpr(
        *feature_exprs, "string(id % 20 = 0) AS kind"
    )
    training_data = forest.RandomForest(seed=1).prepare(
        df, FeatureSet(("x", "y"), (), "kind")
    )
    model = forest.RandomForest(seed=1).learn(
        training_data, {"num_trees": 1, "max_depth": 4, "max_bins": 8}
    )[-1]
    assert (
        model.totalNumNodes == 1
        and 15
        < trees.estimate_nodes_per_tree(
            trees.prepare_tree_input(training_data), 4, 8, 1
        )
        <= 31
    )


@pytest.mark.parametrize(("depth", "interval"), [(10, -1), (15, 10)])
def test_checkpointing_is_enabled_only_for_deep_forests(examples, depth, interval):
    model = forest.RandomForest(seed=1).fit(
        examples, features.STANDARD_FEATURES, SMALL_FOREST_PARAMS | {"max_depth": depth}
    )
    assert model.stages[-2].getCheckpointInterval() == interval
