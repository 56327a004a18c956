-- uses: located_incidents, top_categories_share
SELECT incident_category, count(*) AS total, count(nullif(resolution, 'Open or Active')) AS resolved,
       (resolved * 100000 // total + 5) // 10 / 100 AS resolution_rate_pct
FROM located_incidents SEMI JOIN top_categories_share USING (incident_category)
GROUP BY incident_category
