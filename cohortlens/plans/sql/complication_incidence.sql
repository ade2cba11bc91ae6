-- uses: cell_table, transplant_dates
-- Transplants with a complication within 365 days, as of 2024-07-01.
WITH o AS (
  SELECT patient_id, center, organ,
    CASE form WHEN 'BacterialComp' THEN 'bacterial' WHEN 'Vir_Viral_complications' THEN 'viral'
              WHEN 'ParasiteComp' THEN 'parasitic' WHEN 'Myc_Fungal_complications' THEN 'fungal' END AS type,
    regexp_extract(regexp_replace(value, '^\s+|\s+$', '', 'g'),
      '^([0-9]{1,2})[./-]([0-9]{1,2})[./-]([0-9]{4}|[0-9]{2})(?: .*)?$', ['d', 'm', 'y']) AS p
  FROM cell_table WHERE status > 0 AND field = 'Beginn'
), onsets AS (
  SELECT patient_id, center, organ, type, CAST(try_strptime(
    CASE WHEN length(p.y) = 4 THEN p.y WHEN TRY_CAST(p.y AS INTEGER) >= 69 THEN '19' || p.y ELSE '20' || p.y END
    || '-' || lpad(p.m, 2, '0') || '-' || lpad(p.d, 2, '0'), '%Y-%m-%d') AS DATE) AS onset
  FROM o WHERE type IS NOT NULL AND p.d <> ''
), t AS (
  SELECT * FROM transplant_dates WHERE tx_date + 365 <= DATE '2024-07-01'
), y AS (
  SELECT unnest(['bacterial', 'viral', 'parasitic', 'fungal', 'any']) AS type
), f AS (
  SELECT t.center, t.organ, y.type, EXISTS (
    SELECT 1 FROM onsets o WHERE o.patient_id IS NOT DISTINCT FROM t.patient_id AND o.center IS NOT DISTINCT FROM t.center
      AND o.organ IS NOT DISTINCT FROM t.organ AND o.onset BETWEEN t.tx_date AND t.tx_date + 365
      AND (y.type = 'any' OR o.type = y.type)) AS hit
  FROM t, y
)
SELECT center, organ, type, count(*) AS transplants, count(*) FILTER (hit) AS cases,
  100.0::DOUBLE * count(*) FILTER (hit) / count(*) AS share
FROM f GROUP BY center, organ, type
