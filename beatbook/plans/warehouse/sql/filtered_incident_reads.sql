-- uses: build_clean_table
SELECT 'year' AS lookup, * FROM build_clean_table WHERE incident_year = 2023
UNION ALL
SELECT 'category', * FROM build_clean_table WHERE incident_category = 'Break-In'
UNION ALL
SELECT 'district', * FROM build_clean_table WHERE police_district = 'Gullhaven'
UNION ALL
SELECT 'period', * FROM build_clean_table WHERE incident_datetime >= '2022-03-01' AND incident_datetime < '2022-04-01'
UNION ALL
SELECT 'area', * FROM build_clean_table WHERE latitude BETWEEN 37.43 AND 37.45 AND longitude BETWEEN -123.16 AND -123.13
