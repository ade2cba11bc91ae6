-- uses: manifest_files, form_records_wide
-- Every form data line with its record columns.
SELECT file_id, line_no, export, path, form, organ, patient_id, document_id, container, entry_date, status
FROM form_records_wide
