-- One row per raw incident and column, with the value as text.
SELECT column_name, value
FROM (SELECT COLUMNS(*)::VARCHAR FROM incidents_raw) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
