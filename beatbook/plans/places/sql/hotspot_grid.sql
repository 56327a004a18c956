-- uses: located_incidents
SELECT cell_y, cell_x, count(*) AS incident_count, avg(latitude) AS avg_lat, avg(longitude) AS avg_lon,
       first(incident_category ORDER BY alike DESC, incident_category) AS top_category, max(alike) AS top_category_count
FROM (SELECT *, floor(latitude * 500)::INTEGER AS cell_y, floor(longitude * 500)::INTEGER AS cell_x,
             count(*) OVER (PARTITION BY cell_y, cell_x, incident_category) AS alike
      FROM located_incidents)
GROUP BY ALL
