-- uses: located_incidents
SELECT row_id, cnn,
       count(*) OVER (PARTITION BY cnn ORDER BY incident_datetime
                      RANGE BETWEEN 604800000 PRECEDING AND 1 PRECEDING) AS recent_count,
       count(*) OVER (PARTITION BY cnn, incident_category ORDER BY incident_datetime
                      RANGE BETWEEN 604800000 PRECEDING AND 1 PRECEDING) AS recent_same_category,
       incident_datetime - max(incident_datetime) OVER (PARTITION BY cnn ORDER BY incident_datetime
                      RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ms_since_previous
FROM located_incidents
WHERE cnn IS NOT NULL AND incident_datetime IS NOT NULL
