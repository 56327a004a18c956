-- uses: dated_incidents
SELECT hour(incident_datetime)::INTEGER AS hour_of_day, incident_day_of_week, count(*) AS incident_count
FROM dated_incidents
GROUP BY ALL
