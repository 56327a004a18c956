-- Every staged record with its values converted, unreadable ones as null.
WITH texts AS (SELECT record_no, nullif(COLUMNS(* EXCLUDE record_no), '') AS '\0' FROM incident_staging)
SELECT record_no,
       CASE WHEN regexp_full_match(COLUMNS('^(row_id|incident_id|incident_number|cad_number|cnn)$'),
                                   ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN try_cast(round(try_cast(COLUMNS('^(row_id|incident_id|incident_number|cad_number|cnn)$')
                                         AS DECIMAL(38, 18))) AS BIGINT) END AS '\0',
       CASE WHEN regexp_full_match(COLUMNS('^.*_datetime$'), '\d{4}/\d\d/\d\d (0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M')
            THEN try_strptime(COLUMNS('^.*_datetime$'), '%Y/%m/%d %I:%M:%S %p') END AS '\0',
       CASE WHEN regexp_full_match(incident_date, '\d{4}/\d\d/\d\d')
            THEN try_strptime(incident_date, '%Y/%m/%d')::DATE END AS incident_date,
       CASE WHEN regexp_full_match(incident_time, '([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
            THEN try_cast(incident_time AS TIME)::VARCHAR END AS incident_time,
       CASE WHEN regexp_full_match(COLUMNS('^(incident_year|supervisor_district.*)$'), ' *[+-]?\d+ *')
            THEN try_cast(COLUMNS('^(incident_year|supervisor_district.*)$') AS SMALLINT) END AS '\0',
       CASE WHEN regexp_full_match(incident_code, ' *[+-]?\d+ *')
            THEN try_cast(incident_code AS INTEGER) END AS incident_code,
       CASE WHEN regexp_full_match(COLUMNS('^l.*itude$'), ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
             AND isfinite(try_cast(COLUMNS('^l.*itude$') AS DOUBLE))
            THEN try_cast(COLUMNS('^l.*itude$') AS DOUBLE) END AS '\0',
       coalesce(lower(filed_online) = 'true', false) AS filed_online,
       incident_day_of_week, report_type_code, report_type_description, incident_category, incident_subcategory,
       incident_description, resolution, intersection, police_district, analysis_neighborhood, point
FROM texts
