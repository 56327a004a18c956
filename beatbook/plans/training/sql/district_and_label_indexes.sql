-- uses: feature_rows
SELECT vocabulary, value, count(*) AS row_count,
       (row_number() OVER (PARTITION BY vocabulary ORDER BY count(*) DESC, value) - 1)::INTEGER AS value_index
FROM feature_rows UNPIVOT (value FOR vocabulary IN (police_district, label_raw))
GROUP BY vocabulary, value
