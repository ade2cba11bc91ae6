-- uses: manifest_files
-- Mandatory flags of each form field across exports.
WITH m_lay AS (
  SELECT f.export, f.form, f.m_file_id,
    coalesce(list_position(x.header, 'Feld'), 0) AS f_pos, coalesce(list_position(x.header, 'Pflichtfeld'), 0) AS p_pos
  FROM manifest_files f JOIN export_files x ON x.file_id = f.m_file_id WHERE f.kind = 'form'
), d AS (
  SELECT y.export, y.form,
    CASE WHEN f_pos > 0 AND m.cells[f_pos] <> 'NA' THEN m.cells[f_pos] END AS field,
    CASE WHEN p_pos > 0 AND m.cells[p_pos] <> 'NA' THEN m.cells[p_pos] END AS flag
  FROM meta_lines m JOIN m_lay y ON m.file_id = y.m_file_id
)
SELECT form, field, coalesce(list_sort(list(DISTINCT flag) FILTER (WHERE flag IS NOT NULL)), []::VARCHAR[]) AS flags,
  count(DISTINCT export) AS exports,
  count(DISTINCT flag) > 1 OR bool_or(flag IS NULL) AS conflicting
FROM d GROUP BY form, field
