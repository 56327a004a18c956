-- uses: model_metrics_table
SELECT model, count(*) AS run_count, max(accuracy) AS best_accuracy, max(weighted_f1) AS best_weighted_f1,
       row_number() OVER (ORDER BY max(weighted_f1) DESC NULLS LAST, model)::INTEGER AS position
FROM model_metrics_table
GROUP BY model
