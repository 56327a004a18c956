"""One-vs-rest linear support vector classifiers, trained together in shared passes over the data.

Each classifier minimizes ``mean(hinge loss) + reg_param / 2 * |coefficients|^2`` on standardized features, like Spark
ML's LinearSVC. That estimator needs a few hundred passes per label, and a grid search has one problem per fold, grid
point and label, about 1,500 in total. Here all problems share one aggregation per pass, and grid points that differ
only in their stopping criteria share an optimization path, so a full search takes about thirty passes.

The solver applies Newton's method to a smoothed hinge loss and reduces the smoothing at each step, following Lee and
Mangasarian, "SSVM: A smooth support vector machine for classification", 2001. A column's one-hot slots are mutually
exclusive, so their Hessian block is diagonal and each step takes time and memory linear in the number of slots.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook.ml import linear
from beatbook.ml.classifier import Classifier, Folds, Grid, GridPoint, TrainingSet
from beatbook.ml.encoding import Encoder
from beatbook.ml.linear import FoldModels, Rows, batch_to_matrix
from beatbook.operators.partitioning import repartition_if_needed
from beatbook.shipping import register_pickle_by_value
from beatbook.sources.scratch import cached

register_pickle_by_value(__name__)

# The hinge smoothing width is multiplied by this factor after each accepted step.
_SMOOTHING_DECAY = 0.65

# Damping adds curvature for rows far from the margin, which prevents overshooting when few rows are near it. It is
# increased temporarily for any problem whose step still overshoots.
_MIN_DAMPING = 0.05

# Objective differences below this threshold are treated as floating-point noise.
_EPSILON = 1e-9

_NO_FOLD = -1


class LinearSvc(Classifier):
    """Linear SVC with grid parameters ``reg_param``, ``max_iter`` and ``tol`` (relative convergence tolerance)."""

    name = "linear_svc"

    def learn(self, training: TrainingSet, point: GridPoint) -> list[Transformer]:
        df, encoder = training
        models = fit_folds(
            df.withColumn("fold", F.lit(0)), encoder, {_NO_FOLD: encoder}, [point]
        )
        return linear.build_margin_stages(encoder, models[_NO_FOLD].weights[0])

    def validate(self, folds: Folds, grid: Grid) -> DataFrame:
        return linear.count_held_out_outcomes(
            folds.rows,
            folds.encoders.whole,
            fit_folds(folds.rows, *folds.encoders, grid),
        )


class _FitState(NamedTuple):
    weights: np.ndarray
    objective: float


@dataclass
class _OneVsRestProblem:
    """Solver state for one label and held-out fold, with a per-weight L2 ``penalty``.

    The next pass evaluates the candidate weights ``trial`` with smoothing width ``rounding``. ``path`` records the best
    fit after each completed pass.
    """

    fold: int
    label: int
    reg_param: float
    penalty: np.ndarray
    trial: np.ndarray
    rounding: float = 1.0
    damping: float = _MIN_DAMPING
    path: list[_FitState] = field(default_factory=list)

    def advance(self, loss_stats: np.ndarray) -> None:
        """Take a Newton step using the trial's summed loss statistics, or backtrack halfway if the objective rose."""
        num_weights = len(self.trial)
        losses, gradient, hessian = np.split(
            loss_stats[1:] / loss_stats[0], [2, 2 + num_weights]
        )
        objective, objective_at_prev_smoothing = (
            losses + self.penalty @ self.trial**2 / 2
        )
        if (
            self.path
            and objective_at_prev_smoothing > self.path[-1].objective + _EPSILON
        ):
            self.path.append(self.path[-1])
            self.trial = (self.trial + self.path[-1].weights) / 2
            self.damping = min(1.0, 4 * self.damping)
        else:
            self.path.append(_FitState(self.trial, objective))
            self.trial = self.trial - self._newton_step(
                gradient + self.penalty * self.trial, hessian.reshape(-1, num_weights)
            )
            self.rounding *= _SMOOTHING_DECAY
            self.damping = max(_MIN_DAMPING, self.damping / 2)

    def result(self, point: GridPoint) -> np.ndarray | None:
        """Return the first weights that meet the grid point's stopping criteria, or None if more passes are needed."""
        for step, (previous, current) in enumerate(pairwise(self.path), start=1):
            within_tolerance = (
                previous.objective - current.objective
                <= point["tol"] * previous.objective + _EPSILON
            )
            if step >= point["max_iter"] or (
                within_tolerance and current is not previous
            ):
                return current.weights
        return None

    def _newton_step(self, gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        """Solve for the Newton step using the Schur complement of the one-hot block.

        ``hessian`` holds only the rows for the numeric features and the intercept. The intercept row also gives the
        diagonal of the one-hot block. Scaling that diagonal by the number of categorical columns gives an upper bound
        that accounts for the curvature between columns.
        """
        num_numeric = len(hessian)
        numeric_block = hessian[:, :num_numeric]
        cross_block = hessian[:, num_numeric:]
        num_categorical = np.round(cross_block[-1].sum() / numeric_block[-1, -1])
        diagonal = np.maximum(
            num_categorical * cross_block[-1] + self.penalty[num_numeric:], _EPSILON**2
        )
        schur = (
            numeric_block
            + np.diag(self.penalty[:num_numeric])
            - cross_block / diagonal @ cross_block.T
        )
        numeric_step = np.linalg.lstsq(
            schur,
            gradient[:num_numeric] - cross_block @ (gradient[num_numeric:] / diagonal),
        )[0]
        return np.concatenate(
            [
                numeric_step,
                (gradient[num_numeric:] - numeric_step @ cross_block) / diagonal,
            ]
        )


def fit_folds(
    df: DataFrame,
    full_encoder: Encoder,
    fold_encoders: Mapping[int, Encoder],
    grid: Grid,
) -> dict[int, FoldModels]:
    """Fit every grid point for each fold, holding out that fold's rows and using its encoder."""
    penalties = {
        fold: _compute_penalties(full_encoder, encoder)
        for fold, encoder in fold_encoders.items()
    }
    labels = {
        fold: linear.map_label_indices(full_encoder, encoder)
        for fold, encoder in fold_encoders.items()
    }
    problems = {
        (fold, label, reg_param): _OneVsRestProblem(
            fold, label, reg_param, reg_param * penalty, np.zeros(len(penalty))
        )
        for fold, penalty in penalties.items()
        for label in labels[fold]
        for reg_param in {point["reg_param"] for point in grid}
    }

    def is_active(problem: _OneVsRestProblem) -> bool:
        return any(
            problem.result(point) is None
            for point in grid
            if point["reg_param"] == problem.reg_param
        )

    with cached(
        linear.select_unscaled_features(
            repartition_if_needed(df, *df.columns), full_encoder
        ).mapInArrow(_pack_blocks, "block binary")
    ) as blocks_df:
        active_problems = list(problems.values())
        while active_problems:
            for index, loss_stats in _aggregate_loss_stats(
                blocks_df, full_encoder, active_problems
            ).collect():
                active_problems[index].advance(loss_stats.toArray())
            active_problems = [
                problem for problem in active_problems if is_active(problem)
            ]

    def get_weights(fold: int) -> list[list[np.ndarray]]:
        return [
            [
                problems[fold, label, point["reg_param"]].result(point)
                for label in labels[fold]
            ]
            for point in grid
        ]

    return {
        fold: FoldModels(np.array(get_weights(fold)), labels[fold])
        for fold in fold_encoders
    }


def _compute_penalties(full_encoder: Encoder, fold_encoder: Encoder) -> np.ndarray:
    """Return the L2 penalty factor for each unscaled weight.

    A standardized coefficient is the unscaled weight times the feature's standard deviation. Constant features are
    still penalized, so their weights stay at 0 and the intercept absorbs their contribution.
    """
    slot_stddevs = [
        fold_encoder.slot_deviations(column, full_encoder.counts[column])
        for column in full_encoder.features.categorical
    ]
    stddevs = np.concatenate(
        [[stats.deviation for stats in fold_encoder.spreads], *slot_stddevs]
    )
    return np.insert(
        np.where(stddevs > 0, stddevs**2, 1.0), len(fold_encoder.spreads), 0.0
    )


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch({"block": [batch_to_matrix(batch).tobytes()]})


def _aggregate_loss_stats(
    blocks_df: DataFrame, encoder: Encoder, problems: Sequence[_OneVsRestProblem]
) -> DataFrame:
    """Sum :func:`_compute_loss_stats` for each problem in a single pass over the data."""
    num_numeric = len(encoder.spreads) + 1
    num_columns = num_numeric + len(encoder.features.categorical) + 2
    trials_by_fold: dict[int, dict] = {}
    for index, problem in enumerate(problems):
        trials_by_fold.setdefault(problem.fold, {})[index] = (
            problem.label,
            problem.trial,
            problem.rounding,
            problem.damping,
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for block in (
            block for batch in batches for block in batch["block"].to_pylist()
        ):
            rows = Rows.of(np.frombuffer(block).reshape(num_columns, -1), num_numeric)
            for fold, fold_trials in trials_by_fold.items():
                training_rows = rows.where(rows.folds != fold)
                for index, trial in fold_trials.items():
                    totals[index] = totals.get(index, 0) + _compute_loss_stats(
                        training_rows, *trial
                    )
        if totals:
            yield pa.record_batch(
                {"problem": list(totals), "sums": list(totals.values())}
            )

    partial_sums_df = blocks_df.mapInArrow(
        aggregate_partition, "problem bigint, sums array<double>"
    )
    return partial_sums_df.groupBy("problem").agg(
        Summarizer.sum(array_to_vector("sums"))
    )


def _compute_loss_stats(
    rows: Rows, label: int, weights: np.ndarray, smoothing: float, damping: float
) -> np.ndarray:
    """Return the row count, losses at the current and previous smoothing, gradient, and numeric rows of the Hessian."""

    def weighted_feature_sums(row_weights: np.ndarray) -> np.ndarray:
        num_slots = len(weights) - len(rows.numbers)
        slot_sums = np.bincount(
            rows.slots.ravel(), np.tile(row_weights, len(rows.slots)), num_slots
        )
        return np.concatenate([rows.numbers @ row_weights, slot_sums])

    y = np.where(rows.labels == label, 1.0, -1.0)
    # The hinge loss is (slack + |slack|) / 2, and smooth_abs is a smooth approximation of |slack|.
    slack = 1 - y * rows.margins(weights)
    smooth_abs, prev_smooth_abs = (
        np.sqrt(slack**2 + width**2)
        for width in (smoothing, smoothing / _SMOOTHING_DECAY)
    )
    losses = [(slack + smooth_abs).sum(), (slack + prev_smooth_abs).sum()]
    hessian = map(
        weighted_feature_sums,
        rows.numbers * ((damping + (smoothing / smooth_abs) ** 2) / smooth_abs),
    )
    return np.append(
        len(y),
        np.concatenate(
            [losses, weighted_feature_sums(-y * (1 + slack / smooth_abs)), *hessian]
        )
        / 2,
    )
