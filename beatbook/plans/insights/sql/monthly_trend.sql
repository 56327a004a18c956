-- uses: dated_incidents
SELECT incident_year, month(incident_datetime)::INTEGER AS month, count(*) AS incident_count
FROM dated_incidents
WHERE incident_year >= 2018
GROUP BY ALL
