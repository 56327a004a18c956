-- uses: named_predictions
SELECT run_id, model, actual_category, predicted_category, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY run_id, model, actual_category) AS share_of_actual
FROM named_predictions
GROUP BY 1, 2, 3, 4
