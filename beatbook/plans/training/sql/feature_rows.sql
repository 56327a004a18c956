-- uses: dated_incidents
SELECT row_id, incident_category, hour(incident_datetime)::INTEGER AS hour,
       (dayofweek(incident_datetime) + 1)::INTEGER AS day_of_week, month(incident_datetime)::INTEGER AS month,
       incident_year AS year, latitude, longitude, coalesce(police_district, 'Unknown') AS police_district,
       if(incident_category IN (SELECT incident_category FROM dated_incidents
                                GROUP BY ALL ORDER BY count(*) DESC, incident_category LIMIT 10),
          incident_category, 'Other') AS label_raw
FROM dated_incidents
