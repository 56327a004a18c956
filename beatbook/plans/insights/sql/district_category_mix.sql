-- uses: located_incidents
SELECT *, incident_count / sum(incident_count) OVER (PARTITION BY police_district) AS district_share,
       district_share / (sum(incident_count) OVER (PARTITION BY incident_category) / sum(incident_count) OVER ()) AS lift,
       row_number() OVER (PARTITION BY police_district ORDER BY incident_count DESC, incident_category)::INTEGER
           AS position
FROM (SELECT coalesce(police_district, 'Unknown') AS police_district, incident_category, count(*) AS incident_count
      FROM located_incidents
      GROUP BY 1, 2)
