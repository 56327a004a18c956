-- uses: named_predictions
SELECT run_id, model, class_index, if(class_index = label, actual_category, predicted_category) AS category,
       count(*) FILTER (label = class_index) AS actual_rows,
       count(*) FILTER (prediction = class_index) AS predicted_rows,
       count(*) FILTER (label = prediction) AS correct_rows,
       correct_rows / greatest(actual_rows, 1) AS class_recall,
       correct_rows / greatest(predicted_rows, 1) AS class_precision,
       2 * correct_rows / (actual_rows + predicted_rows) AS f1
FROM (SELECT *, unnest(list_distinct([label, prediction])) AS class_index
      FROM named_predictions
      WHERE label IS NOT NULL AND prediction IS NOT NULL)
GROUP BY 1, 2, 3, 4
