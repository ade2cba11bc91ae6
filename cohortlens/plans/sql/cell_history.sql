-- uses: cell_table, form_records, export_catalog
-- Runs of a document's exports in which a cell has the same status, value and entry state.
WITH held AS (
  SELECT DISTINCT c.center, r.form, r.patient_id, r.document_id, r.export, c.export_date
  FROM form_records r JOIN export_catalog c USING (export)
  WHERE r.status IS NOT NULL AND r.export IN (SELECT export FROM cell_table)
), versions AS (
  SELECT *, row_number() OVER w AS place, lead(export) OVER w AS following FROM held
  WINDOW w AS (PARTITION BY center, form, patient_id, document_id ORDER BY export_date ASC NULLS FIRST, export ASC)
), states AS (
  SELECT DISTINCT center, form, patient_id, document_id, field, status, value, entry_state, export FROM cell_table
), placed AS (
  SELECT s.*, v.export_date, v.place, v.following,
    v.place - row_number() OVER (PARTITION BY s.center, s.form, s.patient_id, s.document_id, s.field, s.status, s.value,
                                 s.entry_state ORDER BY v.place) AS run
  FROM states s JOIN versions v ON v.export = s.export AND v.center IS NOT DISTINCT FROM s.center AND v.form = s.form
   AND v.patient_id IS NOT DISTINCT FROM s.patient_id AND v.document_id IS NOT DISTINCT FROM s.document_id
)
SELECT center, form, patient_id, document_id, field, status, value, entry_state,
  arg_min(export, place) AS first_export, arg_max(export, place) AS last_export,
  min(struct_pack(p := place, d := export_date)).d AS valid_from, count(*) AS exports,
  max(struct_pack(p := place, f := following)).f AS next_export
FROM placed GROUP BY center, form, patient_id, document_id, field, status, value, entry_state, run
