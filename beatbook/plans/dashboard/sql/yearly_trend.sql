-- uses: dated_incidents
SELECT incident_year, count(*) AS incident_count, count(DISTINCT month(incident_datetime))::INTEGER AS months_covered
FROM dated_incidents
WHERE incident_year >= 2018
GROUP BY ALL
