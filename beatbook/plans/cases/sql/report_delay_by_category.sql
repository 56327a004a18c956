-- uses: located_incidents
SELECT incident_category, count(*) FILTER (delay < 0) AS negative_count, count(*) FILTER (delay >= 0) AS row_count,
       count(*) FILTER (delay BETWEEN 0 AND 1440) AS within_day_count,
       avg(delay) FILTER (delay >= 0) AS mean_minutes, median(delay) FILTER (delay >= 0) AS median_minutes
FROM (SELECT incident_category, (report_datetime - incident_datetime) / 60000 AS delay FROM located_incidents)
WHERE delay IS NOT NULL
GROUP BY ALL
