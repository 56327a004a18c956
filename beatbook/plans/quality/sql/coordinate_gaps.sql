SELECT incident_category, CASE WHEN filed_online THEN 'online' ELSE 'desk' END AS channel, count(*) AS raw_rows,
       count(*) - count(latitude + longitude) AS dropped_rows,
       count(coalesce(latitude, longitude)) - count(latitude + longitude) AS half_located_rows,
       1 - count(latitude + longitude) / count(*) AS dropped_share
FROM incidents_raw
GROUP BY ALL
