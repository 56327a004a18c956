WITH versions AS (
    SELECT struct_pack(*COLUMNS(* EXCLUDE (update_id, exported_at))) AS incident, update_id, exported_at
    FROM (SELECT * FROM incidents_raw UNION BY NAME SELECT * FROM incident_updates)),
kept AS (
    FROM versions
    QUALIFY incident IS DISTINCT FROM lag(incident) OVER (PARTITION BY incident.row_id ORDER BY update_id NULLS FIRST))
SELECT incident.*, update_id, row_number() OVER in_order::INTEGER AS version, exported_at AS valid_from,
       lead(exported_at) OVER in_order AS valid_to, lead(true) OVER in_order IS NULL AS is_current
FROM kept
WINDOW in_order AS (PARTITION BY incident.row_id ORDER BY update_id NULLS FIRST)
