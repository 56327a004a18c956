-- uses: feature_rows
SELECT label_raw, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share,
       count(DISTINCT incident_category) AS category_count
FROM feature_rows
GROUP BY label_raw
