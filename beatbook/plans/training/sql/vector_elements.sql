-- One row per feature row and position of its unscaled vector.
-- uses: feature_rows, district_and_label_indexes, district_slots
SELECT row_id, label_raw, value_index AS label, generate_subscripts(vector, 1) AS position, unnest(vector) AS x
FROM (SELECT *, [hour, day_of_week, month, year, latitude, longitude]
                || [(slot = police_district)::DOUBLE FOR slot IN slots] AS vector
      FROM (SELECT *, (FROM district_slots) AS slots FROM feature_rows))
JOIN district_and_label_indexes ON vocabulary = 'label_raw' AND value = label_raw
