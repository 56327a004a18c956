-- uses: located_incidents
SELECT incident_day_of_week, count(*) AS incident_count FROM located_incidents GROUP BY ALL
