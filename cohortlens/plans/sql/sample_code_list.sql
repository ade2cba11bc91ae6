-- uses: manifest_files
-- Pooled sample-type codes per kind.
WITH c AS (
  SELECT DISTINCT f.kind, f.c_file_id AS file_id FROM manifest_files f
  WHERE f.kind IN ('blood', 'other') AND f.c_file_id IS NOT NULL
), lay AS (
  SELECT c.kind, c.file_id, coalesce(list_position(x.header, 'Feld'), 0) AS f_pos,
    coalesce(list_position(x.header, 'Code'), 0) AS c_pos, coalesce(list_position(x.header, 'Bedeutung'), 0) AS b_pos
  FROM c JOIN export_files x USING (file_id)
), v AS (
  SELECT y.kind,
    CASE WHEN f_pos > 0 AND m.cells[f_pos] NOT IN ('NA', '') THEN m.cells[f_pos] END AS feld,
    CASE WHEN c_pos > 0 AND m.cells[c_pos] NOT IN ('NA', '') THEN m.cells[c_pos] END AS code,
    CASE WHEN b_pos > 0 AND m.cells[b_pos] NOT IN ('NA', '') THEN m.cells[b_pos] END AS meaning
  FROM meta_lines m JOIN lay y USING (file_id)
)
SELECT DISTINCT kind, code, meaning FROM v WHERE contains(feld, 'Probenart')
