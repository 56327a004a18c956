-- uses: located_incidents
SELECT * EXCLUDE point REPLACE (
    epoch_ms(incident_datetime - incident_datetime % 1000) AS incident_datetime,
    epoch_ms(incident_date)::DATE AS incident_date,
    strftime(epoch_ms(incident_time), '%H:%M') AS incident_time,
    epoch_ms(report_datetime - report_datetime % 1000) AS report_datetime)
FROM located_incidents
