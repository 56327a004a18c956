-- uses: raw_cells
SELECT column_name, value, count(*) AS row_count, count(*) / (SELECT count(*) FROM incidents_raw) AS share,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value)::INTEGER AS position
FROM raw_cells
WHERE value IS NOT NULL
  AND column_name IN ('incident_year', 'incident_day_of_week', 'report_type_code', 'filed_online', 'incident_category',
                      'incident_subcategory', 'resolution', 'police_district', 'analysis_neighborhood',
                      'supervisor_district')
GROUP BY column_name, value
