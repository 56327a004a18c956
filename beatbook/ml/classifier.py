"""Base interface and shared helpers for fitting and tuning classifiers."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import product
from typing import ClassVar, NamedTuple

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import IndexToString
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook.concurrency import map_concurrently
from beatbook.ml.encoding import Encoder, FeatureSet, FoldEncoders, Scaling, fit_encoder
from beatbook.ml.evaluation import count_outcomes
from beatbook.sources import filesystem

GridPoint = dict[str, float]
Grid = Sequence[GridPoint]

# Output column for the predicted label name, shared by all models.
PREDICTED_COLUMN = "predicted_category"

# Columns that identify a single trial in a grid search.
TRIAL_COLUMNS = ["grid_point", "fold"]


def build_param_grid(**param_values: Iterable[float]) -> tuple[GridPoint, ...]:
    """Return all combinations of the given parameter values, with the last parameter varying fastest."""
    return tuple(
        dict(zip(param_values, values, strict=True))
        for values in product(*param_values.values())
    )


class TrainingSet(NamedTuple):
    """Labelled rows and the encoder fitted on exactly those rows."""

    rows: DataFrame
    encoder: Encoder


class Folds(NamedTuple):
    """Labelled rows with a ``fold`` column, and their encoders."""

    rows: DataFrame
    encoders: FoldEncoders

    def training(self, fold: int) -> TrainingSet:
        """Return the training set for ``fold``, made up of all other folds."""
        return TrainingSet(
            self.rows.where(f"fold != {fold}"), self.encoders.without[fold]
        )

    def held_out(self, fold: int) -> DataFrame:
        """Return the validation rows for ``fold``."""
        return self.rows.where(f"fold = {fold}")


class Classifier(ABC):
    """Base class for classifiers whose hyperparameters are given by a grid point."""

    name: ClassVar[str]
    scaling: ClassVar[Scaling] = Scaling.STANDARD

    @abstractmethod
    def learn(self, training: TrainingSet, params: GridPoint) -> list[Transformer]:
        """Fit and return the stages that map the feature columns to a label index in ``prediction``."""

    def prepare(self, df: DataFrame, features: FeatureSet) -> TrainingSet:
        """Fit this classifier's encoder on ``df`` and return both as a training set."""
        return TrainingSet(df, fit_encoder(df, features, self.scaling))

    def fit(
        self, df: DataFrame, features: FeatureSet, params: GridPoint
    ) -> PipelineModel:
        """Fit the full pipeline, from feature columns to predicted label name, using only ``df``."""
        return self.fit_prepared(self.prepare(df, features), params)

    def fit_prepared(self, training: TrainingSet, params: GridPoint) -> PipelineModel:
        """Fit the pipeline like :meth:`fit`, reusing an already fitted encoder."""
        if not training.encoder.labels:
            raise ValueError(f"no rows to train {self.name} on")
        label_decoder = IndexToString(
            inputCol="prediction",
            outputCol=PREDICTED_COLUMN,
            labels=training.encoder.labels,
        )
        return PipelineModel([*self.learn(training, params), label_decoder])

    def validate(self, folds: Folds, grid: Grid) -> DataFrame:
        """Return the held-out ``row_count`` per ``grid_point``, ``fold``, ``label`` and ``prediction``.

        This fits one full pipeline per fold and grid point. Subclasses override it when fits can share work.
        """

        def predict(trial: tuple[int, int]) -> DataFrame:
            grid_idx, fold = trial
            scored_df = self.fit_prepared(
                folds.training(fold), grid[grid_idx]
            ).transform(folds.held_out(fold))
            pairs_df = scored_df.select(
                F.lit(grid_idx),
                F.lit(fold),
                folds.encoders.whole.features.label,
                PREDICTED_COLUMN,
            )
            return pairs_df.toDF(*TRIAL_COLUMNS, "label", "prediction")

        trials = product(range(len(grid)), folds.encoders.without)
        prediction_dfs = map_concurrently(folds.rows.sparkSession, predict, trials)
        return count_outcomes(reduce(DataFrame.union, prediction_dfs), TRIAL_COLUMNS)


def get_labels(model: PipelineModel) -> list[str]:
    """Return the labels of a fitted or loaded model in index order, most frequent first."""
    return model.stages[-1].getLabels()


def save_model(model: PipelineModel, path: str) -> None:
    """Save a model and all its stages, overwriting any model at ``path``."""
    with filesystem.replacing(SparkSession.active(), path) as staging_path:
        model.save(staging_path)
