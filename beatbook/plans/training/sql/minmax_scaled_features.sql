-- uses: vector_elements, vector_spreads
SELECT row_id, label, list(if(low < high, (x - low) / (high - low), 0.5) ORDER BY position) AS features
FROM vector_elements JOIN vector_spreads USING (position)
GROUP BY ALL
