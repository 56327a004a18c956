-- uses: top_categories_share, incidents_by_weekday, incidents_by_district, resolution_rate, top_neighborhoods
SELECT *, row_number() OVER (PARTITION BY chart ORDER BY value DESC, label)::INTEGER AS position
FROM (SELECT 'top_categories_share', incident_category, incident_count::DOUBLE FROM top_categories_share
      UNION ALL SELECT 'incidents_by_weekday', incident_day_of_week, incident_count FROM incidents_by_weekday
      UNION ALL SELECT 'incidents_by_district', police_district, incident_count FROM incidents_by_district
      UNION ALL SELECT 'resolution_rate', incident_category, resolution_rate_pct FROM resolution_rate
      UNION ALL SELECT 'top_neighborhoods', neighborhood, incident_count FROM top_neighborhoods) bars(chart, label, value)
QUALIFY position <= 50
