-- uses: dated_incidents
SELECT incident_category, sum(peak_count) OVER (PARTITION BY incident_category)::BIGINT AS incident_count,
       peak_day, peak_hour, peak_count, peak_count / incident_count AS peak_share
FROM (SELECT incident_category, (dayofweek(incident_datetime) + 1)::INTEGER AS peak_day,
             hour(incident_datetime)::INTEGER AS peak_hour, count(*) AS peak_count
      FROM dated_incidents
      GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY incident_category ORDER BY peak_count DESC, peak_day, peak_hour) = 1
