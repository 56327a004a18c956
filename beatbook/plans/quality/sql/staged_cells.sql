-- One row per staged record and field, empty text as null.
SELECT record_no, column_name, nullif(text, '') AS value
FROM incident_staging UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE record_no)))
