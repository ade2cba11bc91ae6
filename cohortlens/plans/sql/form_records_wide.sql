-- uses: manifest_files
-- Form lines with their record columns found by header name, plus raw cells and sidecar ids.
WITH lay AS (
  SELECT file_id, export, path, form, organ, header, e_file_id, m_file_id,
    coalesce(list_position(list_transform(header, lambda h: starts_with(h, 'Patient')), true), 0) AS p_pos,
    coalesce(list_position(header, 'Dokument'), 0) AS d_pos,
    coalesce(list_position(header, 'Container'), 0) AS c_pos,
    coalesce(list_position(header, 'Status'), 0) AS s_pos,
    coalesce(list_position(header, 'Erfassungsdatum'), 0) AS e_pos
  FROM manifest_files WHERE kind = 'form'
), raw AS (
  SELECT l.file_id, l.line_no, y.export, y.path, y.form, y.organ, y.header, y.e_file_id, y.m_file_id, y.p_pos, l.cells,
    CASE WHEN y.p_pos > 0 THEN l.cells[y.p_pos] END AS p_raw,
    CASE WHEN y.d_pos > 0 THEN l.cells[y.d_pos] END AS d_raw,
    CASE WHEN y.c_pos > 0 THEN l.cells[y.c_pos] END AS c_raw,
    CASE WHEN y.s_pos > 0 THEN l.cells[y.s_pos] END AS s_raw,
    CASE WHEN y.e_pos > 0 THEN l.cells[y.e_pos] END AS e_raw
  FROM form_lines l JOIN lay y USING (file_id)
), nulled AS (
  SELECT *,
    regexp_replace(CASE WHEN p_raw NOT IN ('NA', '') THEN p_raw END, '^\s+|\s+$', '', 'g') AS patient_id,
    regexp_replace(CASE WHEN d_raw NOT IN ('NA', '') THEN d_raw END, '^\s+|\s+$', '', 'g') AS document_id,
    regexp_replace(CASE WHEN c_raw NOT IN ('NA', '') THEN c_raw END, '^\s+|\s+$', '', 'g') AS container,
    CASE WHEN e_raw NOT IN ('NA', '') THEN e_raw END AS entry_date,
    regexp_replace(CASE WHEN s_raw NOT IN ('NA', '') THEN s_raw END, '^\s+|\s+$', '', 'g') AS s_txt
  FROM raw
)
SELECT file_id, line_no, export, path, form, organ, patient_id, document_id, container, entry_date,
       CASE WHEN regexp_full_match(s_txt, '-?[0-9]+') THEN TRY_CAST(s_txt AS INTEGER) END AS status,
       cells, header, e_file_id, m_file_id, p_pos
FROM nulled
