-- One row per complete export row and position of its unscaled vector.
-- uses: district_slots
SELECT update_id, row_id, incident_category, NOT list_contains(slots, district) AS unseen_district,
       generate_subscripts(vector, 1) AS position, unnest(vector) AS x
FROM (SELECT *, [hour(clock), dayofweek(clock) + 1, month(clock), incident_year, latitude, longitude]
                || [(slot = district)::DOUBLE FOR slot IN slots] AS vector
      FROM (SELECT DISTINCT *, epoch_ms(incident_datetime) AS clock, coalesce(police_district, 'Unknown') AS district,
                            (FROM district_slots) AS slots
            FROM incident_updates
            WHERE incident_datetime + latitude + longitude IS NOT NULL))
