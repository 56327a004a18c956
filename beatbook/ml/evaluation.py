"""Classification metrics for many models at once, all derived from confusion matrix counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook.functions.measures import ratio_or_zero


def count_outcomes(predictions_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` per group, ``label`` and ``prediction``, dropping null labels and predictions."""
    valid_df = predictions_df.dropna(subset=["label", "prediction"])
    return valid_df.groupBy(*group_cols, "label", "prediction").agg(
        F.count("*").alias("row_count")
    )


def compute_class_metrics(
    outcomes_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute recall, precision and F1 for each ``class_index`` that occurs as a label or prediction in a group."""
    correct_expr = "if(label = prediction, row_count, 0)"
    label_struct = f"struct(label AS class_index, row_count AS actual, 0L AS predicted, {correct_expr} AS correct)"
    prediction_struct = "struct(prediction AS class_index, 0L AS actual, row_count AS predicted, 0L AS correct)"
    totals_df = (
        outcomes_df.selectExpr(
            *group_cols, f"inline(array({label_struct}, {prediction_struct}))"
        )
        .groupBy(*group_cols, "class_index")
        .agg(
            *(
                F.sum(column).alias(f"{column}_rows")
                for column in ("actual", "predicted", "correct")
            )
        )
    )
    return totals_df.withColumns(
        {
            "class_recall": ratio_or_zero("correct_rows", "actual_rows"),
            "class_precision": ratio_or_zero("correct_rows", "predicted_rows"),
            "f1": F.expr("2 * correct_rows / (actual_rows + predicted_rows)"),
        }
    )


def compute_model_metrics(
    outcomes_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute accuracy, support-weighted F1 and majority-class baseline accuracy for each group."""
    return (
        compute_class_metrics(outcomes_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(actual_rows) AS row_count"),
            F.expr("sum(correct_rows) / sum(actual_rows) AS accuracy"),
            F.expr("sum(f1 * actual_rows) / sum(actual_rows) AS weighted_f1"),
            F.expr("max(actual_rows) / sum(actual_rows) AS majority_accuracy"),
        )
    )
