-- Entry-state labels of each export's first EntryStates file.
WITH firsts AS (
  SELECT export, arg_min(file_id, (path, file_id)) AS file_id
  FROM export_files WHERE contains(path, 'EntryStates') GROUP BY export
), lay AS (
  SELECT f.export, f.file_id,
    coalesce(list_position(x.header, 'Code'), 0) AS code_pos,
    coalesce(list_position(x.header, 'Label'), 0) AS label_pos,
    coalesce(list_position(x.header, 'Beschreibung'), 0) AS desc_pos
  FROM firsts f JOIN export_files x USING (file_id)
), vals AS (
  SELECT y.export,
    CASE WHEN code_pos > 0 THEN m.cells[code_pos] END AS code,
    CASE WHEN label_pos > 0 THEN m.cells[label_pos] END AS label,
    CASE WHEN desc_pos > 0 THEN m.cells[desc_pos] END AS description
  FROM meta_lines m JOIN lay y USING (file_id)
)
SELECT export,
  CASE WHEN code NOT IN ('NA', '') THEN code END AS code,
  CASE WHEN label NOT IN ('NA', '') THEN label END AS label,
  CASE WHEN description NOT IN ('NA', '') THEN description END AS description
FROM vals
WHERE contains(CASE WHEN description NOT IN ('NA', '') THEN description END, 'Zustand')
