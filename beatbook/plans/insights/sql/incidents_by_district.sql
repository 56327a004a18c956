-- uses: located_incidents
SELECT coalesce(police_district, 'Unknown') AS police_district, count(*) AS incident_count,
       round(avg(latitude), 4) AS avg_lat, round(avg(longitude), 4) AS avg_lon
FROM located_incidents
GROUP BY 1
