-- The clean rows that have a datetime.
-- uses: build_clean_table
SELECT * FROM build_clean_table WHERE incident_datetime IS NOT NULL
