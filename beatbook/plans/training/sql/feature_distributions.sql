-- uses: feature_rows
SELECT label_raw, feature, count(*) AS row_count, avg(value) AS mean_value, stddev_samp(value) AS std_value,
       min(value) AS min_value, max(value) AS max_value
FROM feature_rows UNPIVOT (value FOR feature IN (hour, day_of_week, month, year, latitude, longitude))
GROUP BY ALL
