WITH versions AS (
    SELECT false AS exported, * FROM incidents_raw
    UNION ALL
    SELECT true, * EXCLUDE (update_id, exported_at) FROM incident_updates
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY update_id DESC) = 1),
cells AS (
    FROM (SELECT exported, row_id, COLUMNS(* EXCLUDE (exported, row_id))::VARCHAR FROM versions)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (exported, row_id)))))
SELECT column_name,
       CASE WHEN was.value IS NULL THEN 'filled' WHEN now.value IS NULL THEN 'cleared' ELSE 'changed' END AS correction,
       count(*) AS row_count
FROM cells was JOIN cells now USING (row_id, column_name)
WHERE NOT was.exported AND now.exported AND was.value IS DISTINCT FROM now.value
GROUP BY ALL
