-- uses: cell_table, form_records, export_catalog
-- Cells of each document's newest export among those that yield cells.
WITH held AS (
  SELECT c.center, r.form, r.patient_id, r.document_id, r.export, c.export_date
  FROM form_records r JOIN export_catalog c USING (export)
  WHERE r.status IS NOT NULL AND r.export IN (SELECT export FROM cell_table)
), newest AS (
  SELECT center, form, patient_id, document_id, export FROM held
  QUALIFY row_number() OVER (PARTITION BY center, form, patient_id, document_id
                             ORDER BY export_date DESC NULLS LAST, export DESC) = 1
)
SELECT t.* FROM cell_table t JOIN newest n
  ON n.export = t.export AND n.center IS NOT DISTINCT FROM t.center AND n.form IS NOT DISTINCT FROM t.form
 AND n.patient_id IS NOT DISTINCT FROM t.patient_id AND n.document_id IS NOT DISTINCT FROM t.document_id
