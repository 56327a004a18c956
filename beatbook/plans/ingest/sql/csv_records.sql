-- The fields of each record after the header of each well-quoted file.
SELECT file_id, regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1) AS fields
FROM (SELECT file_id, unnest(records[2:]) AS record
      FROM (SELECT file_id,
                   [regexp_replace(line, '\r$', '') FOR line IN regexp_extract_all(content, '(?:"[^"]*"|[^"\n])+')
                    IF line <> chr(13)] AS records
            FROM incident_csv_files))
