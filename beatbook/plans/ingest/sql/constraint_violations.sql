-- uses: typed_records
WITH checked AS (
    SELECT record_no,
           row_id IS NULL AS "row_id not_null",
           incident_year IS NULL AS "incident_year not_null",
           incident_day_of_week IS NULL AS "incident_day_of_week not_null",
           incident_category IS NULL AS "incident_category not_null",
           incident_year < 2018 AS "incident_year range",
           latitude < 37 OR latitude > 38.5 AS "latitude range",
           longitude < -123.5 OR longitude > -122 AS "longitude range",
           length(incident_day_of_week) > 10 AS "incident_day_of_week max_length",
           length(report_type_code) > 10 AS "report_type_code max_length",
           length(report_type_description) > 100 AS "report_type_description max_length",
           length(incident_category) > 100 AS "incident_category max_length",
           length(incident_subcategory) > 150 AS "incident_subcategory max_length",
           length(resolution) > 100 AS "resolution max_length",
           length(intersection) > 250 AS "intersection max_length",
           length(police_district) > 50 AS "police_district max_length",
           length(analysis_neighborhood) > 100 AS "analysis_neighborhood max_length",
           length(point) > 100 AS "point max_length",
           row_id IS NOT NULL AND record_no > min(record_no) OVER (PARTITION BY row_id) AS "row_id unique"
    FROM typed_records
    UNION ALL BY NAME SELECT NULL AS record_no)
SELECT split_part(name, ' ', 1) AS column_name, split_part(name, ' ', 2) AS rule,
       count(*) FILTER (broken) AS violations, min(record_no) FILTER (broken) AS first_record_no
FROM checked UNPIVOT INCLUDE NULLS (broken FOR name IN (COLUMNS(* EXCLUDE record_no)))
GROUP BY name
