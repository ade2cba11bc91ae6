-- Columns compared line by line in the documents that two exports deliver under different names.
WITH f AS (
  SELECT file_id, export, header, regexp_replace(regexp_replace(path, '^.*/', '', 's'), '\.csv$', '') AS file,
    CASE WHEN contains(export, 'HD') THEN 'HD' WHEN contains(export, 'KUM') THEN 'KUM' WHEN contains(export, 'MRI') THEN 'MRI'
         WHEN contains(export, 'TUE') THEN 'TUE' WHEN contains(export, 'MHH') THEN 'MHH' END AS center
  FROM export_files WHERE list_contains(header, 'Dokument')
), c AS (
  SELECT DISTINCT center, export, file, header, trim(cells[list_position(header, 'Dokument')], e' \t\n\r\f\v') AS document,
    unnest(header) AS col, trim(unnest(cells[:len(header)]), e' \t\n\r\f\v') AS value
  FROM form_lines JOIN f USING (file_id)
), v AS (
  SELECT * FROM c WHERE document NOT IN ('', 'NA') AND value NOT IN ('', 'NA') AND col IS NOT NULL
), p AS (
  SELECT a.file AS file_a, a.col AS column_a, b.file AS file_b, b.col AS column_b, a.center, a.document, max(a.value = b.value) AS same
  FROM v a JOIN v b ON a.center IS NOT DISTINCT FROM b.center AND a.document = b.document AND a.export <> b.export
    AND (a.file < b.file OR a.file = b.file AND a.col < b.col)
    AND (a.file <> b.file OR NOT list_contains(a.header, b.col) AND NOT list_contains(b.header, a.col))
  GROUP BY ALL
)
SELECT file_a, column_a, file_b, column_b, count(*) AS documents, count(*) FILTER (same) AS equal
FROM p GROUP BY ALL HAVING count(*) >= 10 AND count(*) FILTER (same) * 10 >= count(*) * 9
