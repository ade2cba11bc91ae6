-- uses: form_records_wide
-- Every field of every live form line, unpivoted.
WITH u AS (
  SELECT r.file_id, r.line_no, r.export, r.form, r.patient_id, r.document_id, r.cells, r.p_pos,
    unnest(range(1, len(r.header) + 1)) AS position, unnest(r.header) AS field
  FROM form_records_wide r WHERE r.status >= 0
)
SELECT file_id, line_no, CAST(position AS INTEGER) AS position, export, form, patient_id, document_id, field,
  CASE WHEN cells[position] NOT IN ('NA', '') THEN cells[position] END AS value
FROM u
WHERE position <> p_pos AND coalesce(field NOT IN ('Dokument', 'Container', 'Status', 'Erfassungsdatum'), true)
