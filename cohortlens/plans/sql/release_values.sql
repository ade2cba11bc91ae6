-- uses: current_cells
-- What a release may show with five patients as the least group; dates are left where they are and ids are not replaced.
WITH f AS (
  SELECT patient_id, document_id, center, organ, form, field, regexp_replace(value, '^\s+|\s+$', '', 'g') AS t
  FROM current_cells c WHERE status = 2 AND patient_id IS NOT NULL AND (
    SELECT count(DISTINCT patient_id) FROM current_cells g
    WHERE g.status = 2 AND g.center IS NOT DISTINCT FROM c.center AND g.organ IS NOT DISTINCT FROM c.organ) >= 5
), p AS (
  SELECT *, regexp_extract(t, '^([0-9]{1,2})[./-]([0-9]{1,2})[./-]([0-9]{4}|[0-9]{2})(?: .*)?$', ['d', 'm', 'y']) AS g FROM f
), d AS (
  SELECT *, CASE WHEN g.d <> '' THEN CAST(try_strptime(
      CASE WHEN length(g.y) = 4 THEN g.y WHEN TRY_CAST(g.y AS INTEGER) >= 69 THEN '19' || g.y ELSE '20' || g.y END
      || '-' || lpad(g.m, 2, '0') || '-' || lpad(g.d, 2, '0'), '%Y-%m-%d') AS DATE) END AS day,
    CASE WHEN regexp_full_match(t, '-?[0-9]+([.,][0-9]+)?') THEN CAST(replace(t, ',', '.') AS DOUBLE) END AS number
  FROM p
), n AS (
  SELECT form, field, t, count(DISTINCT patient_id) AS patients FROM d WHERE day IS NULL AND number IS NULL GROUP BY ALL
)
SELECT d.patient_id, d.document_id, d.center, d.organ, d.form, d.field, d.day, CASE WHEN day IS NULL THEN number END AS number,
  CASE WHEN day IS NULL AND number IS NULL AND patients >= 5 THEN d.t END AS text
FROM d LEFT JOIN n ON n.form = d.form AND n.field = d.field AND n.t = d.t
