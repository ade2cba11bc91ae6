-- uses: cell_table, transplant_dates, followup_dates
-- Days each transplant was observed free of complications of each type, as of 2024-07-01.
WITH onsets AS (
  SELECT c.patient_id, c.center, c.organ, p.parsed_onset AS onset,
    CASE form WHEN 'BacterialComp' THEN 'bacterial' WHEN 'Vir_Viral_complications' THEN 'viral'
              WHEN 'ParasiteComp' THEN 'parasitic' WHEN 'Myc_Fungal_complications' THEN 'fungal' END AS type
  FROM cell_table c JOIN (
    SELECT text, CASE WHEN g.d <> '' THEN CAST(try_strptime(
      CASE WHEN length(g.y) = 4 THEN g.y WHEN TRY_CAST(g.y AS INTEGER) >= 69 THEN '19' || g.y ELSE '20' || g.y END
      || '-' || lpad(g.m, 2, '0') || '-' || lpad(g.d, 2, '0'), '%Y-%m-%d') AS DATE) END AS parsed_onset
    FROM (SELECT text, regexp_extract(regexp_replace(text, '^\s+|\s+$', '', 'g'),
            '^([0-9]{1,2})[./-]([0-9]{1,2})[./-]([0-9]{4}|[0-9]{2})(?: .*)?$', ['d', 'm', 'y']) AS g
          FROM (SELECT DISTINCT value AS text FROM cell_table WHERE field = 'Beginn' AND value IS NOT NULL))
  ) p ON p.text = c.value
  WHERE c.status > 0 AND c.field = 'Beginn'
), t AS (
  SELECT *, row_number() OVER () AS id FROM transplant_dates WHERE tx_date <= DATE '2024-07-01'
), spans AS (
  SELECT t.patient_id, t.center, t.organ, t.tx_date, y.type,
    (SELECT min(o.onset) FROM onsets o WHERE o.patient_id IS NOT DISTINCT FROM t.patient_id AND o.center IS NOT DISTINCT FROM t.center
       AND o.organ IS NOT DISTINCT FROM t.organ AND o.type IS NOT NULL AND (y.type = 'any' OR o.type = y.type)
       AND o.onset BETWEEN t.tx_date AND DATE '2024-07-01') - t.tx_date AS hit,
    (SELECT max(f.date) FROM followup_dates f WHERE f.key = 'DateFU' AND f.patient_id IS NOT DISTINCT FROM t.patient_id
       AND f.center IS NOT DISTINCT FROM t.center AND f.organ IS NOT DISTINCT FROM t.organ
       AND f.date BETWEEN t.tx_date AND DATE '2024-07-01') - t.tx_date AS seen
  FROM t, (SELECT unnest(['bacterial', 'viral', 'parasitic', 'fungal', 'any']) AS type) y
)
SELECT patient_id, center, organ, tx_date, type, hit IS NOT NULL AS event, CAST(coalesce(hit, seen, 0) AS INTEGER) AS day FROM spans
