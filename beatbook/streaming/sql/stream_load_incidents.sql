-- uses: validated_records, load_typed_incidents
SELECT loaded.*, checked.record_no
FROM load_typed_incidents loaded JOIN validated_records checked USING (row_id)
WHERE checked.record_no = checked.first_valid_no
