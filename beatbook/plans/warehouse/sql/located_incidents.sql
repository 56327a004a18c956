-- The raw rows that reach the clean table.
SELECT * FROM incidents_raw WHERE incident_category IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
