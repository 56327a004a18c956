-- uses: validated_records
SELECT count(*) AS staged_rows,
       count(*) FILTER (NOT admitted) AS not_admitted_rows,
       count(reason) FILTER (admitted) AS invalid_rows,
       count(*) FILTER (reason IS NULL AND NOT loaded) AS duplicate_rows,
       count(*) FILTER (loaded) AS loaded_rows,
       count(latitude + longitude) FILTER (loaded) AS clean_rows,
       count(latitude + longitude) FILTER (loaded AND incident_datetime IS NOT NULL) AS feature_rows
FROM (SELECT *, record_no = first_valid_no AS loaded,
             row_id IS NOT NULL AND incident_category IS NOT NULL AND coalesce(incident_year, 0) >= 2018 AS admitted
      FROM validated_records)
