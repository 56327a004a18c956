"""Spark ML estimator wrappers and input partitioning shared by the tree ensembles."""

import math

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook.concurrency import DEFAULT_CONCURRENCY
from beatbook.ml.classifier import TrainingSet

# Each task builds and shuffles a histogram per active node regardless of its row count. Partitions are therefore kept
# small only up to the soft task limit; beyond it they grow as large as memory allows.
_TARGET_ROWS_PER_TASK = 60_000
_TASK_COUNT_SOFT_LIMIT = 256

# The estimator caches a few values per row and tree; with 200 trees this many rows take about 1 GB.
_MAX_ROWS_PER_TASK = 500_000

# Cache budget per core, shared by all concurrent fits.
_CACHED_BYTES_PER_CORE = 2**29

# Number of trees trained to estimate the tree size of a full forest.
_SAMPLE_NUM_TREES = 8


class _LazyTreesMixin:
    """Defer creating Python wrappers for a model's trees until they are accessed.

    PySpark evaluates cached properties during parameter discovery, and ``trees`` costs about 60 JVM calls per tree.
    """

    @property
    def trees(self) -> list:
        return super().trees


class _ForestModel(_LazyTreesMixin, RandomForestClassificationModel):
    pass


class _BoostingModel(_LazyTreesMixin, GBTClassificationModel):
    pass


class ForestEstimator(RandomForestClassifier):
    """Spark ML random forest whose model wraps its trees lazily."""

    def _create_model(self, java_model) -> _ForestModel:
        return _ForestModel(java_model)


class BoostingEstimator(GBTClassifier):
    """Spark ML gradient-boosted trees whose model wraps its trees lazily."""

    def _create_model(self, java_model) -> _BoostingModel:
        return _BoostingModel(java_model)


def get_tree_partition_count(row_count: int) -> int:
    """Return the number of partitions for training or scoring trees on ``row_count`` rows."""
    return max(
        min(math.ceil(row_count / _TARGET_ROWS_PER_TASK), _TASK_COUNT_SOFT_LIMIT),
        math.ceil(row_count / _MAX_ROWS_PER_TASK),
    )


def prepare_tree_input(training: TrainingSet) -> DataFrame:
    """Return the ``features`` and ``label`` of a training set, partitioned for fitting trees.

    Bootstrap sampling depends on each row's partition and position. Both are derived from the data alone, so the trees
    are reproducible on any cluster and a recomputed partition yields the same samples.
    """
    df, encoder = training
    num_partitions = get_tree_partition_count(encoder.row_count)
    hashed_df = df.withColumn("_place", F.xxhash64(*df.columns))
    encoded_df = encoder.transform(
        hashed_df.repartition(num_partitions, "_place").sortWithinPartitions("_place")
    )

    # Declaring the number of classes saves the estimator a pass to infer it. Spark requires at least two.
    label_metadata = {
        "ml_attr": {"type": "nominal", "num_vals": max(2, len(encoder.labels))}
    }
    return encoded_df.select(
        "features",
        F.col("label").cast("double").alias("label", metadata=label_metadata),
    )


def estimate_nodes_per_tree(
    df: DataFrame, max_depth: int, max_bins: int, seed: int
) -> int:
    """Estimate the nodes per tree, before pruning, of a forest trained on the output of :func:`prepare_tree_input`.

    A fitted classification tree can be much smaller because leaves with the same prediction are merged after training.
    A regression tree on the label indices has the same stopping conditions but keeps its leaves.
    """
    regressor = RandomForestRegressor(
        numTrees=_SAMPLE_NUM_TREES,
        maxDepth=max_depth,
        maxBins=max_bins,
        featureSubsetStrategy="sqrt",
        seed=seed,
    )
    return math.ceil(regressor.fit(df).totalNumNodes / _SAMPLE_NUM_TREES)


def get_fit_parallelism(
    spark: SparkSession, cached_bytes: int, limit: int = DEFAULT_CONCURRENCY
) -> int:
    """Return how many fits to run concurrently, up to ``limit``, when each caches ``cached_bytes``.

    A fit that fills the cache budget already saturates all cores, so adding another would only spill cached rows to disk.
    """
    cache_budget = _CACHED_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return max(1, min(limit, cache_budget // max(cached_bytes, 1)))
