-- uses: dated_incidents
SELECT hour(incident_datetime)::INTEGER AS hour_of_day,
       nullif(count(*) FILTER (incident_day_of_week = 'Monday'), 0) AS monday,
       nullif(count(*) FILTER (incident_day_of_week = 'Tuesday'), 0) AS tuesday,
       nullif(count(*) FILTER (incident_day_of_week = 'Wednesday'), 0) AS wednesday,
       nullif(count(*) FILTER (incident_day_of_week = 'Thursday'), 0) AS thursday,
       nullif(count(*) FILTER (incident_day_of_week = 'Friday'), 0) AS friday,
       nullif(count(*) FILTER (incident_day_of_week = 'Saturday'), 0) AS saturday,
       nullif(count(*) FILTER (incident_day_of_week = 'Sunday'), 0) AS sunday
FROM dated_incidents
GROUP BY ALL
