-- uses: feature_rows, score_with_saved_model
SELECT update_id, row_id, actual_category, predicted_category, actual_category = predicted_category AS correct
FROM score_with_saved_model
JOIN (SELECT DISTINCT update_id,
             if(incident_category IN (SELECT label_raw FROM feature_rows), incident_category, 'Other') AS actual_category
      FROM incident_updates) USING (update_id)
