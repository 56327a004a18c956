"""Random forest classifier."""

from contextlib import ExitStack
from functools import cache
from itertools import product

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook.concurrency import DEFAULT_CONCURRENCY, map_concurrently
from beatbook.ml.classifier import Classifier, Folds, Grid, GridPoint, TrainingSet
from beatbook.ml.encoding import Encoder
from beatbook.ml.trees import (
    ForestEstimator,
    estimate_nodes_per_tree,
    prepare_tree_input,
    get_tree_partition_count,
    get_fit_parallelism,
)
from beatbook.schemas import BIGINT, DOUBLE, INT, schema_of
from beatbook.sources.literals import create_literal_df
from beatbook.sources.scratch import cached

# The driver JVM holds a forest during training. These are its heap budgets per fit and per node, the latter about twice
# a node's actual size. In local mode the driver also holds the histograms of the training task.
_HEAP_PER_FIT = 2**26
_HEAP_PER_LOCAL_FIT = 2**28
_HEAP_PER_NODE = 1_000

# The executors cache each row's binned features and, per tree, its bootstrap sample count and last three node IDs.
_CACHED_BYTES_PER_ROW = 200
_CACHED_BYTES_PER_TREE = 16

# Spark truncates the lineage after this many iterations by checkpointing every row's node ID in every tree. A forest
# no deeper than this would only checkpoint as training finishes.
_CHECKPOINT_INTERVAL = 10

_OUTCOME_SCHEMA = schema_of(
    grid_point=INT, fold=INT, label=INT, prediction=DOUBLE, row_count=BIGINT
)


class RandomForest(Classifier):
    """Spark ML random forest. Grid points specify ``num_trees``, ``max_depth`` and ``max_bins``.

    A fitted forest depends only on the training data, grid point and seed, never on the cluster or the number of
    concurrent fits. With ``balanced``, rows are weighted so that every class has the same total weight.
    """

    name = "random_forest"

    def __init__(self, seed: int, *, balanced: bool = False):
        self.seed = seed
        self.balanced = balanced

    def learn(self, training: TrainingSet, params: GridPoint) -> list[Transformer]:
        with cached(self._input(training)) as train_df:
            return [*training.encoder.vector_stages(), self._grow(train_df, params)]

    def validate(self, folds: Folds, grid: Grid) -> DataFrame:
        """Fit every grid point on every fold. Each fold is encoded and partitioned once, and only counts are collected.

        Fits from all folds are queued by forest size, so that many small forests can train concurrently even when the
        heap has room for only one of the largest.
        """
        spark = folds.rows.sparkSession
        encoders = folds.encoders.without
        train_dfs, validation_dfs = {}, {}

        def run_trial(trial: tuple[int, int]) -> list[tuple]:
            grid_idx, fold = trial
            model = (
                self._grow(train_dfs[fold], grid[grid_idx])
                .setRawPredictionCol("")
                .setProbabilityCol("")
            )
            counts_df = (
                model.transform(validation_dfs[fold])
                .groupBy("label", "prediction")
                .count()
            )
            return [(grid_idx, fold, *outcome) for outcome in counts_df.collect()]

        largest_train_fold, results = (
            max(encoders, key=lambda fold: encoders[fold].row_count),
            [],
        )
        with ExitStack() as stack:
            for fold, encoder in encoders.items():
                encoded_df = encoder.transform(folds.held_out(fold)).select(
                    "features", "label"
                )
                train_dfs[fold] = stack.enter_context(
                    cached(self._input(folds.training(fold)))
                )
                # Every task deserializes the whole forest, which takes longer than scoring a few thousand rows.
                num_partitions = get_tree_partition_count(
                    folds.encoders.whole.row_count - encoder.row_count
                )
                validation_dfs[fold] = stack.enter_context(
                    cached(encoded_df.coalesce(num_partitions))
                )
            for parallelism, grid_indices in self._queues(
                train_dfs[largest_train_fold],
                encoders[largest_train_fold].row_count,
                grid,
            ).items():
                results += map_concurrently(
                    spark, run_trial, product(grid_indices, encoders), parallelism
                )
        return create_literal_df(
            spark,
            [outcome for outcomes in results for outcome in outcomes],
            _OUTCOME_SCHEMA,
        )

    def _queues(
        self, df: DataFrame, row_count: int, grid: Grid
    ) -> dict[int, list[int]]:
        """Group grid indices by how many such forests can train on ``df`` concurrently, largest forest first.

        Deep trees stay far below their maximum size, so it is measured when assuming the maximum would idle cores.
        """
        spark = df.sparkSession
        max_bins = max(params["max_bins"] for params in grid)
        queues = {}
        nodes_per_tree = cache(
            lambda depth: estimate_nodes_per_tree(df, depth, max_bins, self.seed)
        )
        for grid_idx, params in sorted(
            enumerate(grid), key=lambda kv: (-kv[1]["max_depth"], -kv[1]["num_trees"])
        ):
            parallelism = estimate_forest_parallelism(spark, params, row_count)
            if (
                _max_fits_for_heap(spark, _estimate_max_nodes(params, row_count))
                < parallelism
            ):
                parallelism = min(
                    parallelism,
                    _max_fits_for_heap(
                        spark, params["num_trees"] * nodes_per_tree(params["max_depth"])
                    ),
                )
            queues.setdefault(parallelism, []).append(grid_idx)
        return queues

    def _input(self, training: TrainingSet) -> DataFrame:
        df = prepare_tree_input(training)
        if not self.balanced:
            return df
        weights = list(compute_class_weights(training.encoder.label_counts).values())
        return df.withColumn(
            "weight", F.get(F.lit(weights), F.col("label").cast("int"))
        )

    def _grow(
        self, df: DataFrame, params: GridPoint
    ) -> RandomForestClassificationModel:
        estimator = ForestEstimator(
            numTrees=params["num_trees"],
            maxDepth=params["max_depth"],
            maxBins=params["max_bins"],
            seed=self.seed,
            cacheNodeIds=True,
            checkpointInterval=(
                _CHECKPOINT_INTERVAL
                if params["max_depth"] > _CHECKPOINT_INTERVAL
                else -1
            ),
        )
        return (estimator.setWeightCol("weight") if self.balanced else estimator).fit(
            df
        )


def compute_class_weights(label_counts: dict[str, int]) -> dict[str, float]:
    """Return per-label row weights that balance the classes while preserving the total weight."""
    total = sum(label_counts.values())
    return {
        label: total / (len(label_counts) * count)
        for label, count in label_counts.items()
    }


def get_feature_importances(model: PipelineModel, encoder: Encoder) -> dict[str, float]:
    """Return a fitted forest's impurity-based feature importances, summing each categorical feature's one-hot slots.

    If the forest has no splits, all features get equal importance.
    """
    sources = encoder.position_sources
    importances = dict.fromkeys(sources, 0.0)
    for source, importance in zip(
        sources, model.stages[-2].featureImportances.toArray(), strict=True
    ):
        importances[source] += float(importance)
    return (
        importances
        if any(importances.values())
        else dict.fromkeys(importances, 1 / len(importances))
    )


def estimate_forest_parallelism(
    spark: SparkSession, params: GridPoint, row_count: int
) -> int:
    """Estimate how many such forests the executors can train concurrently on ``row_count`` rows without spilling.

    A fit on a small dataset runs one task at a time, so it takes one fit per core to saturate a cluster.
    """
    cached_bytes = row_count * (
        _CACHED_BYTES_PER_ROW + _CACHED_BYTES_PER_TREE * params["num_trees"]
    )
    return get_fit_parallelism(
        spark,
        cached_bytes,
        max(DEFAULT_CONCURRENCY, spark.sparkContext.defaultParallelism),
    )


def _estimate_max_nodes(params: GridPoint, row_count: int) -> int:
    return params["num_trees"] * min(2 ** (params["max_depth"] + 1), 2 * row_count)


def _max_fits_for_heap(spark: SparkSession, num_nodes: int) -> int:
    heap_bytes = spark.sparkContext._jvm.java.lang.Runtime.getRuntime().maxMemory()
    bytes_per_fit = (
        _HEAP_PER_LOCAL_FIT
        if spark.sparkContext.master.partition("[")[0] == "local"
        else _HEAP_PER_FIT
    )
    return max(1, heap_bytes // (bytes_per_fit + num_nodes * _HEAP_PER_NODE))
