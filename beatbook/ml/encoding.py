"""Indexing, one-hot encoding and scaling, fitted in one pass and applied with built-in Spark stages.

The vectors match those of a fitted pipeline of StringIndexer, OneHotEncoder, VectorAssembler and scaler. A single
aggregation collects the statistics for all stages and all folds, and the stages are then built from its result.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum
from typing import NamedTuple

import numpy as np
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import (
    ElementwiseProduct,
    OneHotEncoder,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F


class Scaling(StrEnum):
    """Scaling method applied to each element of a feature vector."""

    # Divide by the sample standard deviation, without centering. Constant features become 0.
    STANDARD = "standard"
    # Rescale the fitted range to [0, 1] and clip below at 0. Constant features become 0.5.
    MIN_MAX = "min_max"


class FeatureSet(NamedTuple):
    """A model's inputs and target: numeric SQL expressions, non-null string columns, and the label column."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    label: str


class FeatureStats(NamedTuple):
    """Minimum, maximum and sample standard deviation of a numeric feature."""

    low: float
    high: float
    deviation: float


def slot_column(column: str) -> str:
    """Return the name of the category index column for ``column``. Unseen values get the index after the last."""
    return f"_{column}_slot"


@dataclass(frozen=True)
class Encoder:
    """Fitted statistics for encoding rows as feature vectors. Create one with :func:`fit_encoder`.

    A vector holds the numeric features, then a one-hot slot for each known value of each categorical column, and is
    sparse when that is more compact. Unseen values set no slot, and rows with a null numeric feature are dropped.
    ``counts`` holds the value counts of the categorical and label columns, most frequent first.
    """

    features: FeatureSet
    scaling: Scaling
    spreads: tuple[FeatureStats, ...]
    counts: dict[str, dict[str, int]]

    @property
    def label_counts(self) -> dict[str, int]:
        """The row count of each label, in label index order."""
        return self.counts[self.features.label]

    @property
    def labels(self) -> list[str]:
        """The label names in index order."""
        return list(self.label_counts)

    @property
    def row_count(self) -> int:
        """The number of rows that the encoder was fitted on."""
        return sum(self.label_counts.values())

    @property
    def position_sources(self) -> list[str]:
        """The source expression or column of each element of the feature vector."""
        slot_sources = [
            column for column in self.features.categorical for _ in self.counts[column]
        ]
        return [*self.features.numeric, *slot_sources]

    def slot_deviations(self, column: str, values: Sequence[str]) -> np.ndarray:
        """Return the sample standard deviation of each value's one-hot slot, or 0 for an unseen value."""
        counts = np.array(
            [self.counts[column].get(value, 0) for value in values], float
        )
        total = self.row_count
        return np.sqrt(counts * (total - counts) / max(total * (total - 1), 1))

    def slot_stages(self) -> list[Transformer]:
        """Build the stages that drop rows with a null numeric feature and add each :func:`slot_column`."""
        not_null_filter = " AND ".join(
            ["true", *(f"({expr}) IS NOT NULL" for expr in self.features.numeric)]
        )
        fitted_columns = [
            column for column in self.features.categorical if self.counts[column]
        ]
        indexers = [
            _build_indexer(column, slot_column(column), list(self.counts[column]))
            for column in fitted_columns
        ]
        return [
            SQLTransformer(statement=f"SELECT * FROM __THIS__ WHERE {not_null_filter}"),
            *indexers,
        ]

    def vector_stages(self) -> list[Transformer]:
        """Build the stages that add the scaled ``features`` vector."""
        numeric_features = zip(self.features.numeric, self.spreads, strict=True)
        sql_exprs = {
            f"_number_{i}": self._scaled(*feature)
            for i, feature in enumerate(numeric_features)
        }
        one_hot_stages = []
        input_cols = list(sql_exprs)
        scales = [1.0] * len(sql_exprs)
        for column in filter(self.counts.get, self.features.categorical):
            values = list(self.counts[column])
            input_cols.append(f"_{column}_slots")
            if len(values) == 1:
                sql_exprs[input_cols[-1]] = self._constant
            else:
                # Adding 0 strips the category names from the metadata, since OneHotEncoder rejects an empty name.
                sql_exprs[f"_{column}_unnamed"] = f"{slot_column(column)} + 0"
                one_hot_stages.append(
                    _build_one_hot_encoder(
                        f"_{column}_unnamed", input_cols[-1], len(values)
                    )
                )
            standardized = self.scaling == Scaling.STANDARD and len(values) > 1
            scales += (
                list(1 / self.slot_deviations(column, values))
                if standardized
                else [1.0] * len(values)
            )

        select_list = ", ".join(
            ["*", *(f"{expr} AS {name}" for name, expr in sql_exprs.items())]
        )
        return [
            *self.slot_stages(),
            SQLTransformer(statement=f"SELECT {select_list} FROM __THIS__"),
            *one_hot_stages,
            VectorAssembler(inputCols=input_cols, outputCol="_assembled"),
            ElementwiseProduct(
                scalingVec=Vectors.dense(scales),
                inputCol="_assembled",
                outputCol="features",
            ),
        ]

    def with_label_numbers(self, df: DataFrame) -> DataFrame:
        """Add the label index as ``label``. Unseen labels get the index after the last."""
        if not self.labels:
            return df.withColumn("label", F.lit(0))
        indexed_df = _build_indexer(
            self.features.label, "label", self.labels
        ).transform(df)
        return indexed_df.withColumn("label", F.col("label").cast("int"))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``features`` and ``label`` to labelled rows."""
        return self.with_label_numbers(
            PipelineModel(self.vector_stages()).transform(df)
        )

    @property
    def _constant(self) -> str:
        return "0D" if self.scaling == Scaling.STANDARD else "0.5D"

    def _scaled(self, expr: str, stats: FeatureStats) -> str:
        if stats.low == stats.high:
            return self._constant
        if self.scaling == Scaling.STANDARD:
            return f"({expr}) / {stats.deviation!r}D"
        return (
            f"greatest(0D, (({expr}) - {stats.low!r}D) / {stats.high - stats.low!r}D)"
        )


class FoldEncoders(NamedTuple):
    """The encoder fitted on all rows and, for each non-empty fold, the encoder fitted with that fold held out."""

    whole: Encoder
    without: dict[int, Encoder]


def fit_encoder(df: DataFrame, features: FeatureSet, scaling: Scaling) -> Encoder:
    """Fit the category vocabularies and numeric feature statistics on ``df`` in a single aggregation."""
    return _build_encoder(
        _summarize_features(df.withColumn("fold", F.lit(0)), features),
        features,
        scaling,
    )


def fit_fold_encoders(
    df: DataFrame, features: FeatureSet, scaling: Scaling
) -> FoldEncoders:
    """Fit all encoders for cross-validation over the ``fold`` column in a single aggregation."""
    groups = _summarize_features(df, features)
    encoders_by_fold = {
        fold: _build_encoder(
            [group for group in groups if group.fold != fold], features, scaling
        )
        for fold in sorted({group.fold for group in groups})
    }
    return FoldEncoders(_build_encoder(groups, features, scaling), encoders_by_fold)


def get_known_values(model: PipelineModel, column: str) -> list[str]:
    """Return the vocabulary of a categorical column from a fitted or loaded model."""
    indexers = (
        stage for stage in model.stages if isinstance(stage, StringIndexerModel)
    )
    return next(
        (
            list(stage.labelsArray[0])
            for stage in indexers
            if stage.getInputCol() == column
        ),
        [],
    )


def _build_indexer(
    input_col: str, output_col: str, values: list[str]
) -> StringIndexerModel:
    return StringIndexerModel.from_labels(
        values, input_col, output_col, handleInvalid="keep"
    )


def _build_one_hot_encoder(
    input_col: str, output_col: str, num_categories: int
) -> Transformer:
    """Fit a one-hot encoder from column metadata, without scanning rows. The dropped last slot is for unseen values."""
    nominal = F.lit(0.0).alias(
        input_col,
        metadata={"ml_attr": {"type": "nominal", "num_vals": num_categories + 1}},
    )
    return OneHotEncoder(inputCol=input_col, outputCol=output_col).fit(
        SparkSession.active().range(0).select(nominal)
    )


def _summarize_features(df: DataFrame, features: FeatureSet) -> list[Row]:
    """Collect row counts per fold and string column value, plus numeric min, max, mean and variance for label groups.

    The result is comparable in size to the models, which have a slot for each value.
    """
    string_columns = [*features.categorical, features.label]
    numeric_columns = {
        f"_number_{i}": F.expr(expr).cast("double")
        for i, expr in enumerate(features.numeric)
    }
    moments = ", ".join(
        f"array(min({x}), max({x}), avg({x}), var_pop({x}))" for x in numeric_columns
    )
    stats_df = (
        df.withColumns(numeric_columns)
        .dropna(subset=[*numeric_columns, *string_columns])
        .unpivot(["fold", *numeric_columns], string_columns, "column", "value")
        .groupBy("fold", "column", "value")
        .agg(F.count("*").alias("rows"), F.expr(f"array({moments})").alias("moments"))
    )
    return sorted(
        stats_df.withColumn(
            "moments", F.when(F.col("column") == features.label, F.col("moments"))
        ).collect()
    )


def _build_encoder(
    groups: list[Row], features: FeatureSet, scaling: Scaling
) -> Encoder:
    counts = {column: Counter() for column in (*features.categorical, features.label)}
    for _, column, value, row_count, _ in groups:
        counts[column][value] += row_count
    ranked = {
        name: dict(sorted(counter.items(), key=lambda kv: (-kv[1], kv[0])))
        for name, counter in counts.items()
    }
    # Each row belongs to exactly one group of the label column.
    label_groups = [group for group in groups if group.column == features.label]
    stats = tuple(
        _pool_feature_stats(label_groups, feature_idx)
        for feature_idx in range(len(features.numeric))
    )
    return Encoder(features, scaling, stats, ranked)


def _pool_feature_stats(groups: list[Row], feature_idx: int) -> FeatureStats:
    """Combine the statistics of one numeric feature across all ``groups``."""
    if not groups:
        return FeatureStats(0.0, 0.0, 0.0)
    sizes = np.array([group.rows for group in groups])
    mins, maxs, means, variances = np.array(
        [group.moments[feature_idx] for group in groups], dtype=float
    ).T
    low, high = float(mins.min()), float(maxs.max())
    sum_of_squares = sizes @ (
        variances + (means - np.average(means, weights=sizes)) ** 2
    )
    return FeatureStats(
        low, high, math.sqrt(sum_of_squares / (sizes.sum() - 1)) if low < high else 0.0
    )
