-- Every staged record, typed, with the reason for rejecting it and the first valid record of its row id.
-- uses: typed_records
SELECT *, min(record_no) FILTER (reason IS NULL) OVER (PARTITION BY row_id) AS first_valid_no
FROM (SELECT t.*,
             CASE WHEN t.row_id IS NULL THEN 'no_row_id'
                  WHEN t.incident_category IS NULL THEN 'no_category'
                  WHEN s.incident_date <> '' AND t.incident_date IS NULL
                    OR s.incident_time <> '' AND t.incident_time IS NULL
                    OR s.incident_year <> '' AND t.incident_year IS NULL
                    OR s.incident_code <> '' AND t.incident_code IS NULL
                    OR s.supervisor_district <> '' AND t.supervisor_district IS NULL
                    OR s.supervisor_district_2012 <> '' AND t.supervisor_district_2012 IS NULL
                    OR s.latitude <> '' AND t.latitude IS NULL
                    OR s.longitude <> '' AND t.longitude IS NULL THEN 'unreadable'
                  WHEN coalesce(t.incident_year, 0) < 2018 THEN 'year'
                  WHEN t.incident_day_of_week IS NULL THEN 'no_weekday'
                  WHEN t.latitude < 37 OR t.latitude > 38.5
                    OR t.longitude < -123.5 OR t.longitude > -122 THEN 'out_of_range'
                  WHEN greatest(length(t.incident_day_of_week), length(t.report_type_code)) > 10
                    OR length(t.police_district) > 50
                    OR greatest(length(t.report_type_description), length(t.incident_category), length(t.resolution),
                                length(t.analysis_neighborhood), length(t.point)) > 100
                    OR length(t.incident_subcategory) > 150
                    OR length(t.intersection) > 250 THEN 'too_long' END AS reason
      FROM typed_records t JOIN incident_staging s USING (record_no))
