SELECT run, incident_category, count(*) AS raw_rows, count(latitude + longitude) AS clean_rows,
       nullif(clean_rows, 0) AS view_rows, if(clean_rows > 0, ['first', 'second'][run], NULL) AS folder
FROM (SELECT 1 AS run, incident_category, latitude, longitude FROM incidents_typed
      UNION ALL
      SELECT 2, incident_category, latitude, longitude FROM incidents_raw)
GROUP BY run, incident_category
