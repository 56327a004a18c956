-- uses: exported_elements, vector_spreads
SELECT update_id, row_id, unseen_district, list(if(low < high, x / deviation, 0) ORDER BY position) AS features
FROM exported_elements JOIN vector_spreads USING (position)
GROUP BY ALL
