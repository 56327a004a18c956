-- uses: vector_elements, vector_spreads, exported_elements
WITH sums AS (
    SELECT label, label_raw, position, count(*) + 1.5 AS size,
           sum(if(low < high, (x - low) / (high - low), 0.5)) + 1.5 AS mass
    FROM vector_elements JOIN vector_spreads USING (position)
    GROUP BY ALL),
model AS (
    SELECT *, ln(size / sum(size) OVER (PARTITION BY position)) AS log_prior,
           ln(mass / sum(mass) OVER (PARTITION BY label)) AS log_weight
    FROM sums),
scores AS (
    SELECT update_id, row_id, label, label_raw,
           max(log_prior) + sum(if(low < high, greatest(0, (x - low) / (high - low)), 0.5) * log_weight) AS score
    FROM exported_elements JOIN vector_spreads USING (position) JOIN model USING (position)
    GROUP BY ALL)
SELECT update_id, row_id, first(label_raw ORDER BY score DESC, label) AS predicted_category,
       exp(max(score)) / sum(exp(score)) AS probability
FROM scores
GROUP BY ALL
