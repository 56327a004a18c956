-- uses: build_clean_table
SELECT incident_category, count(*) AS total_incidents, count(DISTINCT police_district) AS districts_affected,
       min(incident_datetime) AS first_seen, max(incident_datetime) AS last_seen,
       avg(latitude) AS avg_lat, avg(longitude) AS avg_lon
FROM build_clean_table
GROUP BY ALL
