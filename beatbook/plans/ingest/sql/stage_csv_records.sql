-- uses: csv_records
SELECT file_id,
       v[1] AS incident_datetime, v[2] AS incident_date, v[3] AS incident_time, v[4] AS incident_year,
       v[5] AS incident_day_of_week, v[6] AS report_datetime, v[7] AS row_id, v[8] AS incident_id,
       v[9] AS incident_number, v[10] AS cad_number, v[11] AS report_type_code, v[12] AS report_type_description,
       v[13] AS filed_online, v[14] AS incident_code, v[15] AS incident_category, v[16] AS incident_subcategory,
       v[17] AS incident_description, v[18] AS resolution, v[19] AS intersection, v[20] AS cnn,
       v[21] AS police_district, v[22] AS analysis_neighborhood, v[23] AS supervisor_district,
       v[24] AS supervisor_district_2012, v[25] AS latitude, v[26] AS longitude, v[27] AS point,
       v[28] AS neighborhoods, v[29] AS esncag_boundary, v[30] AS central_market_boundary,
       v[31] AS civic_center_boundary, v[32] AS hsoc_zones, v[33] AS iin_areas, v[34] AS current_supervisor_dist,
       v[35] AS current_police_dist
FROM (SELECT file_id, [nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '') FOR f IN fields] AS v
      FROM csv_records
      WHERE len(fields) = 35)
