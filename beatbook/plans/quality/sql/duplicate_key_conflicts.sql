-- uses: typed_records, staged_cells
WITH cells AS (
    SELECT row_id, record_no, column_name, coalesce(value, '') AS value
    FROM typed_records JOIN staged_cells USING (record_no)
    WHERE row_id IS NOT NULL AND column_name <> 'row_id'),
contents AS (SELECT row_id, record_no, list(value ORDER BY column_name) AS content FROM cells GROUP BY ALL),
differing AS (SELECT row_id, column_name FROM cells GROUP BY ALL HAVING count(DISTINCT value) > 1)
SELECT row_id, count(*) AS copies, count(DISTINCT content) AS versions,
       min(record_no) AS first_record_no, max(record_no) AS last_record_no,
       coalesce((SELECT string_agg(column_name, ',' ORDER BY column_name) FROM differing d WHERE d.row_id = c.row_id),
                '') AS differing_columns
FROM contents c
GROUP BY row_id
HAVING count(*) > 1
