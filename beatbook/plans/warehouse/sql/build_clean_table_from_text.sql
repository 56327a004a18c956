WITH numbers AS (
    SELECT *, [CASE WHEN regexp_full_match(text, ' *[+-]?\d+ *') THEN try_cast(text AS BIGINT) END
               FOR text IN [incident_datetime, incident_date, report_datetime]] AS millis
    FROM incidents_raw_text
    WHERE incident_category IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT * EXCLUDE (point, millis, clocks) REPLACE (
    clocks[1] AS incident_datetime, clocks[2]::DATE AS incident_date, clocks[3] AS report_datetime,
    coalesce(lower(filed_online) = 'true', false) AS filed_online)
FROM (SELECT *, [epoch_ms(CASE WHEN ms BETWEEN -62135596800999 AND 253402300799999 THEN ms - ms % 1000 END)
                 FOR ms IN millis] AS clocks
      FROM numbers)
