-- uses: typed_records, staged_cells
WITH outcomes AS (
    SELECT record_no,
           COLUMNS(['row_id', 'incident_id', 'incident_number', 'cad_number', 'cnn', 'incident_datetime',
                    'report_datetime', 'incident_date', 'incident_time', 'incident_year', 'incident_code',
                    'supervisor_district', 'supervisor_district_2012', 'latitude', 'longitude']) IS NOT NULL
    FROM (FROM typed_records UNION ALL BY NAME SELECT NULL AS record_no))
SELECT column_name, count(record_no) - count(value) AS missing_count, count(*) FILTER (readable) AS readable_count,
       count(value) FILTER (NOT readable) AS unreadable_count,
       first(value ORDER BY repeats DESC, value) FILTER (NOT readable AND value IS NOT NULL) AS top_unreadable
FROM (SELECT *, count(*) OVER (PARTITION BY column_name, value) AS repeats
      FROM (FROM outcomes UNPIVOT (readable FOR column_name IN (COLUMNS(* EXCLUDE record_no))))
      LEFT JOIN staged_cells USING (record_no, column_name))
GROUP BY column_name
