-- Every version of every incident: the stored one, without an update id, and the exported ones.
SELECT *, NULL::BIGINT AS update_id FROM incidents_raw
UNION ALL BY NAME
SELECT * EXCLUDE exported_at FROM incident_updates
