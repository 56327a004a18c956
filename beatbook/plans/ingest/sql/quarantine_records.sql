-- uses: validated_records
SELECT record_no, staged.row_id AS row_id_text, coalesce(checked.reason, 'duplicate') AS reason,
       CASE WHEN checked.reason IS NULL THEN first_valid_no END AS kept_record_no
FROM validated_records checked JOIN incident_staging staged USING (record_no)
WHERE record_no IS DISTINCT FROM first_valid_no
