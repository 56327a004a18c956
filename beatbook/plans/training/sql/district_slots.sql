-- The districts in the order of their slots, as one list.
-- uses: district_and_label_indexes
SELECT list(value ORDER BY value_index) FROM district_and_label_indexes WHERE vocabulary = 'police_district'
