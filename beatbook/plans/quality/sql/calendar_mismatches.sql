WITH spelled AS (
    SELECT *, epoch_ms(incident_datetime) AS happened, lower(trim(incident_day_of_week, ' ')) AS spelling,
           ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'] AS names
    FROM incidents_raw),
checked AS (
    SELECT row_id, NOT list_contains(names, incident_day_of_week) AS misspelled,
           incident_year <> year(happened) AS incident_year,
           [name FOR name IN names IF length(spelling) >= 3 AND starts_with(lower(name), spelling)][1]
               <> dayname(happened) AS incident_day_of_week,
           epoch_ms(incident_date)::DATE <> happened::DATE AS incident_date,
           incident_time // 60000 <> hour(happened) * 60 + minute(happened) AS incident_time
    FROM spelled
    UNION ALL BY NAME SELECT NULL AS row_id)
SELECT column_name, count(differs) AS compared_rows, count(*) FILTER (differs) AS mismatched_rows,
       min(row_id) FILTER (differs) AS first_row_id,
       count(*) FILTER (misspelled AND column_name = 'incident_day_of_week') AS misspelled_rows
FROM checked UNPIVOT INCLUDE NULLS (differs FOR column_name IN (COLUMNS(* EXCLUDE (row_id, misspelled))))
GROUP BY column_name
