-- uses: located_incidents
SELECT coalesce(analysis_neighborhood, 'Unknown') AS neighborhood, count(*) AS incident_count
FROM located_incidents
GROUP BY ALL
ORDER BY incident_count DESC, neighborhood
LIMIT 15
