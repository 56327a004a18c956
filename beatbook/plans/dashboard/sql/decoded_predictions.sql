-- uses: named_predictions, model_titles
SELECT run_id, title AS model, actual_category, predicted_category, hour, day_of_week, police_district, latitude,
       longitude, actual_category = predicted_category AS correct
FROM named_predictions JOIN model_titles ON family = named_predictions.model
