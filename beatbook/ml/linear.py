"""Linear classifiers on unscaled features.

A linear model can absorb any scaling into its weights, so all folds of a grid search share one copy of the data: the
numeric features centered on their midrange, a 1 for the intercept, and one slot index per categorical column. The
weights follow the same order, with the one-hot slots of all categorical columns concatenated. Only the weights are as
wide as a one-hot vector.
"""

import json
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook.ml.classifier import TRIAL_COLUMNS
from beatbook.ml.encoding import Encoder, slot_column
from beatbook.shipping import register_pickle_by_value

register_pickle_by_value(__name__)


class Rows(NamedTuple):
    """A batch of :func:`select_unscaled_features` output as arrays, with one array column per input row."""

    numbers: np.ndarray
    slots: np.ndarray
    labels: np.ndarray
    folds: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray, num_numeric: int) -> "Rows":
        """Build a batch from a matrix whose rows are the columns of :func:`select_unscaled_features`."""
        int_columns = matrix[num_numeric:].astype(np.int64)
        return cls(matrix[:num_numeric], int_columns[:-2], *int_columns[-2:])

    def where(self, mask: np.ndarray) -> "Rows":
        """Filter the rows by a boolean ``mask``."""
        return Rows(*(np.compress(mask, array, axis=-1) for array in self))

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Compute each row's margin for one or more weight vectors."""
        numeric_weights, slot_weights = np.split(weights, [len(self.numbers)], axis=-1)
        return numeric_weights @ self.numbers + slot_weights[..., self.slots].sum(
            axis=-2
        )


class FoldModels(NamedTuple):
    """One fold's ``weights`` by grid point and label, its ``labels``, and the ``floors`` that clip numeric features."""

    weights: np.ndarray
    labels: np.ndarray
    floors: np.ndarray | float = -np.inf


def get_feature_origin(encoder: Encoder) -> np.ndarray:
    """Return the midrange of each numeric feature.

    Centering on it preserves precision for features like longitude, which lies thousands of standard deviations from 0.
    """
    return np.array([(stats.low + stats.high) / 2 for stats in encoder.spreads])


def map_label_indices(full_encoder: Encoder, fold_encoder: Encoder) -> np.ndarray:
    """Map the labels of ``fold_encoder`` to their indices in ``full_encoder``."""
    return np.array([full_encoder.labels.index(label) for label in fold_encoder.labels])


def select_unscaled_features(df: DataFrame, encoder: Encoder) -> DataFrame:
    """Select the centered numeric features, a constant 1, the slot indices, ``label`` and ``fold``, all as doubles.

    ``df`` should hold the rows that ``encoder`` was fitted on.
    """
    numeric_exprs = [
        f"{expr} AS number_{i}"
        for i, expr in enumerate(_centered_numeric_exprs(encoder))
    ]
    slot_exprs = [
        f"{slot_column(column)} + {start} AS {slot_column(column)}"
        for column, start, _ in _iter_slot_ranges(encoder)
    ]
    indexed_df = encoder.with_label_numbers(
        PipelineModel(encoder.slot_stages()).transform(df)
    )
    return indexed_df.selectExpr(
        *numeric_exprs, *slot_exprs, "double(label)", "double(fold)"
    )


def batch_to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Stack the columns of a :func:`select_unscaled_features` batch as the rows of a matrix."""
    return np.stack([column.to_numpy() for column in batch.columns])


def count_held_out_outcomes(
    df: DataFrame, encoder: Encoder, models: Mapping[int, FoldModels]
) -> DataFrame:
    """Score each fold's held-out rows with all its models in one pass, and count the (label, prediction) pairs."""
    num_numeric = len(encoder.spreads) + 1
    num_labels = len(encoder.labels)

    def count_batch_outcomes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in (
            Rows.of(batch_to_matrix(batch), num_numeric) for batch in batches
        ):
            for fold, (weights, labels, lower_bounds) in models.items():
                fold_rows = batch.where(batch.folds == fold)
                fold_rows = fold_rows._replace(
                    numbers=np.maximum(fold_rows.numbers.T, lower_bounds).T
                )
                for grid_idx, model_weights in enumerate(weights):
                    predictions = labels[
                        fold_rows.margins(model_weights).argmax(axis=0)
                    ]
                    pairs, counts = np.unique(
                        fold_rows.labels * num_labels + predictions, return_counts=True
                    )
                    columns = np.broadcast_arrays(
                        grid_idx, fold, *np.divmod(pairs, num_labels), counts
                    )
                    yield pa.record_batch(list(np.stack(columns)), output_cols)

    output_cols = [*TRIAL_COLUMNS, "label", "prediction", "row_count"]
    counts_df = select_unscaled_features(df, encoder).mapInArrow(
        count_batch_outcomes, ", ".join(f"{name} bigint" for name in output_cols)
    )
    return counts_df.groupBy(output_cols[:-1]).agg(
        F.sum("row_count").alias("row_count")
    )


def build_margin_stages(encoder: Encoder, weights: np.ndarray) -> list[Transformer]:
    """Build SQL stages that add per-label ``margins`` and their argmax (lowest index on ties) as ``prediction``."""
    exprs = _centered_numeric_exprs(encoder)

    def build_margin_expr(
        numeric_weights: list[float], slot_weights: list[float]
    ) -> str:
        terms = [
            f"{weight!r}D * {expr}"
            for weight, expr in zip(numeric_weights, exprs, strict=True)
        ]
        for column, start, stop in _iter_slot_ranges(encoder):
            weights_json = json.dumps([*slot_weights[start:stop], 0.0])
            terms.append(
                f"from_json('{weights_json}', 'array<double>')[int({slot_column(column)})]"
            )
        return " + ".join(terms)

    margins = ", ".join(
        build_margin_expr(coefs[: len(exprs)], coefs[len(exprs) :])
        for coefs in weights.tolist()
    )
    argmax_expr = "double(array_position(margins, array_max(margins)) - 1)"
    statement = f"SELECT *, {argmax_expr} AS prediction FROM (SELECT *, array({margins}) AS margins FROM __THIS__)"
    return [*encoder.slot_stages(), SQLTransformer(statement=statement)]


def _centered_numeric_exprs(encoder: Encoder) -> list[str]:
    expr_origins = zip(
        encoder.features.numeric, get_feature_origin(encoder).tolist(), strict=True
    )
    return [*(f"(({expr}) - ({origin!r}D))" for expr, origin in expr_origins), "1D"]


def _iter_slot_ranges(encoder: Encoder) -> Iterator[tuple[str, int, int]]:
    start = 0
    for column in encoder.features.categorical:
        yield column, start, (start := start + len(encoder.counts[column]))
