SELECT incident_category, count(*) AS total, count(nullif(resolution, 'Open or Active')) AS resolved,
       (resolved * 100000 // total + 5) // 10 / 100 AS resolution_rate_pct
FROM (SELECT * FROM incident_updates QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY update_id DESC) = 1)
WHERE latitude + longitude IS NOT NULL
GROUP BY incident_category
