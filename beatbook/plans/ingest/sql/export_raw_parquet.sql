SELECT * REPLACE (
    epoch_ms(date_trunc('millisecond', incident_datetime)) AS incident_datetime,
    epoch_ms(incident_date) AS incident_date,
    CASE WHEN regexp_full_match(incident_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
         THEN epoch_ms(try_cast(incident_time AS TIME)) END AS incident_time,
    incident_year::INTEGER AS incident_year,
    epoch_ms(date_trunc('millisecond', report_datetime)) AS report_datetime,
    supervisor_district::INTEGER AS supervisor_district,
    supervisor_district_2012::INTEGER AS supervisor_district_2012)
FROM incidents_typed
