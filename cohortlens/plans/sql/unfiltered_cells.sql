-- uses: export_catalog, manifest_files, form_records_wide, entry_state_scan
-- Cells of every live form line and dictionary-flagged field, before the rule on near-empty exports.
WITH data AS (
  SELECT * FROM form_records_wide WHERE status >= 0
), e_lay AS (
  SELECT x.file_id, x.header,
    coalesce(list_position(list_transform(x.header, lambda h: starts_with(h, 'Patient')), true), 0) AS p_pos,
    coalesce(list_position(x.header, 'Dokument'), 0) AS d_pos,
    coalesce(list_position(x.header, 'Status'), 0) AS s_pos
  FROM export_files x WHERE x.file_id IN (SELECT e_file_id FROM manifest_files WHERE kind = 'form')
), states AS (
  SELECT s.file_id AS e_file_id, s.cells AS state_cells, y.header AS e_header,
    regexp_replace(CASE WHEN y.p_pos > 0 AND s.cells[y.p_pos] NOT IN ('NA', '') THEN s.cells[y.p_pos] END, '^\s+|\s+$', '', 'g') AS patient_id,
    regexp_replace(CASE WHEN y.d_pos > 0 AND s.cells[y.d_pos] NOT IN ('NA', '') THEN s.cells[y.d_pos] END, '^\s+|\s+$', '', 'g') AS document_id,
    regexp_replace(CASE WHEN y.s_pos > 0 AND s.cells[y.s_pos] NOT IN ('NA', '') THEN s.cells[y.s_pos] END, '^\s+|\s+$', '', 'g') AS s_txt
  FROM state_lines s JOIN e_lay y USING (file_id)
), live_states AS (
  SELECT * FROM states
  WHERE regexp_full_match(s_txt, '-?[0-9]+') AND TRY_CAST(s_txt AS INTEGER) >= 0
), m_lay AS (
  SELECT f.file_id AS data_file_id, f.m_file_id,
    coalesce(list_position(x.header, 'Feld'), 0) AS f_pos,
    coalesce(list_position(x.header, 'Pflichtfeld'), 0) AS p_pos
  FROM manifest_files f JOIN export_files x ON x.file_id = f.m_file_id WHERE f.kind = 'form'
), dict AS (
  SELECT y.data_file_id,
    CASE WHEN f_pos > 0 AND m.cells[f_pos] <> 'NA' THEN m.cells[f_pos] END AS feld,
    CASE WHEN p_pos > 0 AND m.cells[p_pos] <> 'NA' THEN m.cells[p_pos] END AS pflichtfeld
  FROM meta_lines m JOIN m_lay y ON m.file_id = y.m_file_id
), fields AS (
  SELECT d.file_id, u.pos AS value_pos, u.name AS field
  FROM (SELECT DISTINCT file_id, header, p_pos FROM form_records_wide) d,
       LATERAL (SELECT unnest(range(1, len(d.header) + 1)) AS pos, unnest(d.header) AS name) u
  WHERE u.pos <> d.p_pos AND coalesce(u.name NOT IN ('Dokument', 'Container', 'Status', 'Erfassungsdatum'), true)
), flagged AS (
  SELECT f.file_id, f.value_pos, f.field, dict.pflichtfeld AS mandatory
  FROM fields f JOIN dict ON dict.data_file_id = f.file_id AND dict.feld = f.field
  WHERE dict.pflichtfeld IS NOT NULL
), joined AS (
  SELECT d.*, s.state_cells, s.e_header
  FROM data d LEFT JOIN live_states s
    ON s.e_file_id = d.e_file_id AND s.patient_id = d.patient_id AND s.document_id = d.document_id
), cells AS (
  SELECT j.export, j.organ, j.form, j.path AS file, j.patient_id, j.document_id, j.container, j.status, j.entry_date,
    fl.field,
    CASE WHEN j.cells[fl.value_pos] NOT IN ('NA', '') THEN j.cells[fl.value_pos] END AS value,
    fl.mandatory,
    CASE WHEN coalesce(list_position(j.e_header, fl.field), 0) > 0
          AND j.state_cells[list_position(j.e_header, fl.field)] NOT IN ('NA', '')
         THEN j.state_cells[list_position(j.e_header, fl.field)] END AS entry_state
  FROM joined j JOIN flagged fl ON fl.file_id = j.file_id
)
SELECT c.export, cat.export_date, cat.center, c.organ, c.form, c.file, c.patient_id, c.document_id, c.container,
       c.status, c.entry_date, c.field, c.value, c.mandatory, c.entry_state, l.label AS entry_state_label
FROM cells c
LEFT JOIN export_catalog cat USING (export)
LEFT JOIN entry_state_scan l ON l.export = c.export AND l.code = c.entry_state
