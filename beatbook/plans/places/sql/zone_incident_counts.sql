-- uses: located_incidents
WITH rings AS (
    SELECT zone_id, [c FOR c IN ring IF c.latitude + c.longitude IS NOT NULL] AS corners FROM zone_boundaries),
edges AS (
    SELECT zone_id, p.latitude AS y1, p.longitude AS x1, q.latitude AS y2, q.longitude AS x2
    FROM (SELECT zone_id, unnest(corners) AS p, unnest(corners[2:] || corners[:1]) AS q
          FROM rings WHERE len(corners) >= 3)),
inside AS (
    SELECT zone_id, row_id, resolution
    FROM located_incidents JOIN edges ON latitude >= least(y1, y2) AND latitude < greatest(y1, y2)
    WHERE longitude < (x2 - x1) * (latitude - y1) / (y2 - y1) + x1
    GROUP BY ALL
    HAVING count(*) % 2 = 1)
SELECT zone_id, zone_name, count(row_id) AS incident_count,
       count(nullif(resolution, 'Open or Active')) AS resolved_count
FROM zone_boundaries LEFT JOIN inside USING (zone_id)
GROUP BY ALL
