-- uses: csv_records
SELECT file_id, file_name, strlen(content) AS byte_count, len(string_split(content, chr(10))) - 1 AS line_count,
       (SELECT count(*) FROM csv_records r WHERE r.file_id = f.file_id) AS record_count,
       (SELECT count(*) FROM csv_records r WHERE r.file_id = f.file_id AND len(fields) <> 35) AS malformed_count
FROM incident_csv_files f
