SELECT incident_day, coalesce(police_district, 'Unknown') AS police_district, count(*) AS incident_count,
       count(*) FILTER (exported_at::DATE - incident_day > 7) AS late_count
FROM (SELECT *, epoch_ms(incident_datetime)::DATE AS incident_day
      FROM incident_updates
      QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY update_id) = 1)
WHERE incident_datetime + latitude + longitude IS NOT NULL
GROUP BY 1, 2
