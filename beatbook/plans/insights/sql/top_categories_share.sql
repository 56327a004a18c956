-- uses: located_incidents
SELECT incident_category, count(*) AS incident_count,
       (count(*) * 100000 // (SELECT count(*) FROM located_incidents) + 5) // 10 / 100 AS pct
FROM located_incidents
GROUP BY incident_category
ORDER BY incident_count DESC, incident_category
LIMIT 10
