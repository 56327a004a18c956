-- uses: incident_versions
SELECT * FROM incident_versions QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY update_id NULLS FIRST) = 1
