SELECT incident_number, count(*) AS row_count, count(DISTINCT incident_id) AS report_count,
       count(DISTINCT incident_category) AS category_count,
       epoch_ms(min(report_datetime)) AS first_reported, epoch_ms(max(report_datetime)) AS last_reported,
       first(resolution ORDER BY report_datetime DESC NULLS LAST, row_id DESC) AS latest_resolution,
       coalesce(latest_resolution <> 'Open or Active', false) AS resolved
FROM incidents_raw
WHERE incident_number IS NOT NULL
GROUP BY incident_number
