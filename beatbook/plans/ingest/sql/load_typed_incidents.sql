-- uses: validated_records
SELECT row_id, incident_datetime, incident_date, incident_time, incident_year, incident_day_of_week, report_datetime,
       incident_id, incident_number, cad_number, report_type_code, report_type_description, filed_online,
       incident_code, incident_category, incident_subcategory, incident_description, resolution, intersection, cnn,
       police_district, analysis_neighborhood, supervisor_district, supervisor_district_2012, latitude, longitude, point
FROM validated_records
WHERE record_no = first_valid_no
