-- uses: dated_incidents
WITH counts AS (
    SELECT coalesce(police_district, 'Unknown') AS police_district, incident_datetime::DATE AS incident_day,
           count(*) AS incidents
    FROM dated_incidents
    GROUP BY ALL),
days AS (
    SELECT police_district, incident_day, coalesce(incidents, 0) AS incident_count
    FROM (SELECT DISTINCT police_district FROM counts)
    CROSS JOIN (SELECT unnest(generate_series(min(incident_day), max(incident_day), INTERVAL 1 DAY))::DATE AS incident_day
                FROM counts)
    LEFT JOIN counts USING (police_district, incident_day)),
expected AS (
    SELECT *, if(count(*) OVER earlier = 8, median(incident_count) OVER earlier, NULL) AS expected_count
    FROM days
    WINDOW earlier AS (PARTITION BY police_district, dayofweek(incident_day) ORDER BY incident_day
                       ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING))
SELECT *, (incident_count - expected_count) / sqrt(greatest(expected_count, 1)) AS score,
       CASE WHEN score > 3 THEN 'surge' WHEN score < -3 THEN 'dip' WHEN score IS NOT NULL THEN 'usual' END AS status
FROM expected
