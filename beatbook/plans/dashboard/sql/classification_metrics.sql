-- uses: per_class_recall
SELECT run_id, model, sum(actual_rows)::BIGINT AS row_count, sum(correct_rows) / row_count AS accuracy,
       sum(f1 * actual_rows) / row_count AS weighted_f1, max(actual_rows) / row_count AS majority_accuracy
FROM per_class_recall
GROUP BY run_id, model
