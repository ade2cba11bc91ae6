-- uses: cell_table, manifest_files
-- Person-variable files of the kept exports, unpivoted.
WITH f AS (
  SELECT file_id, export, path, header,
    coalesce(list_position(list_transform(header, lambda h: starts_with(h, 'Patient')), true), 0) AS p_pos
  FROM manifest_files
  WHERE kind = 'person' AND NOT contains(path, 'LabBio') AND export IN (SELECT DISTINCT export FROM cell_table)
), u AS (
  SELECT f.export, f.path, f.p_pos, l.cells, unnest(range(1, len(f.header) + 1)) AS pos, unnest(f.header) AS field
  FROM form_lines l JOIN f USING (file_id)
)
SELECT export, path AS file,
  regexp_replace(CASE WHEN p_pos > 0 AND cells[p_pos] NOT IN ('NA', '') THEN cells[p_pos] END, '^\s+|\s+$', '', 'g') AS patient_id,
  field, CASE WHEN cells[pos] NOT IN ('NA', '') THEN cells[pos] END AS value
FROM u WHERE pos <> p_pos AND coalesce(field <> 'Erfassungsdatum', true)
