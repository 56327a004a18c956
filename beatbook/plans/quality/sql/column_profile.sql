-- uses: staged_cells
SELECT column_name, count(record_no) - count(value) AS missing_count,
       1 - count(value) / nullif(count(record_no), 0) AS missing_rate,
       count(DISTINCT value) AS distinct_count, min(value) AS min_value, max(value) AS max_value,
       max(length(value))::INTEGER AS max_length
FROM (SELECT column_name FROM (DESCRIBE incident_staging) WHERE column_name <> 'record_no')
LEFT JOIN staged_cells USING (column_name)
GROUP BY ALL
