-- The prediction log with the names of its class numbers.
SELECT prediction_log.*,
       coalesce(CASE WHEN label >= 0 THEN class_names[label + 1::BIGINT] END, 'Unknown') AS actual_category,
       coalesce(CASE WHEN prediction >= 0 THEN class_names[prediction + 1::BIGINT] END, 'Unknown') AS predicted_category
FROM prediction_log LEFT JOIN model_runs USING (run_id)
