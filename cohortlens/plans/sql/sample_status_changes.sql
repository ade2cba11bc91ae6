-- uses: manifest_files, export_catalog
-- Sample records whose set of statuses differs between exports.
WITH lay AS (
  SELECT file_id, kind, export, list_transform(header, lambda h: lower(regexp_replace(h, '([a-z])([A-Z])', '\1_\2', 'g'))) AS h
  FROM manifest_files WHERE kind IN ('blood', 'other')
), raw AS (
  SELECT y.kind, y.export, l.cells[list_position(h, 'patient_id')] AS p, l.cells[list_position(h, 'dokument')] AS d,
    l.cells[list_position(h, 'container')] AS c, regexp_replace(l.cells[list_position(h, 'status')], '^\s+|\s+$', '', 'g') AS s
  FROM form_lines l JOIN lay y USING (file_id)
), r AS (
  SELECT kind, export,
    CASE WHEN p NOT IN ('NA', '') THEN regexp_replace(p, '^\s+|\s+$', '', 'g') END AS patient_id,
    CASE WHEN d NOT IN ('NA', '') THEN regexp_replace(d, '^\s+|\s+$', '', 'g') END AS document_id,
    CASE WHEN c NOT IN ('NA', '') THEN regexp_replace(c, '^\s+|\s+$', '', 'g') END AS container,
    CAST(s AS INTEGER) AS status
  FROM raw WHERE regexp_full_match(s, '-?[0-9]+')
), x AS (
  SELECT kind, patient_id, document_id, container, export, list_sort(list(DISTINCT status)) AS held FROM r GROUP BY ALL
), z AS (
  SELECT x.*, row_number() OVER (PARTITION BY kind, patient_id, document_id, container
                                 ORDER BY export_date DESC NULLS LAST, export DESC) AS age
  FROM x JOIN export_catalog USING (export)
), a AS (
  SELECT kind, patient_id, document_id, container, count(*) AS exports,
    list_sort(list_distinct(flatten(list(held)))) AS statuses, max(CASE WHEN age = 1 THEN list_max(held) END) AS latest_status
  FROM z GROUP BY ALL HAVING count(DISTINCT held) > 1
)
SELECT *, list_contains(statuses, 2) AND latest_status <> 2 AS outdated_final FROM a
