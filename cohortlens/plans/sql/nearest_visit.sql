-- uses: milestone_windows, current_cells, parse_dmy
-- The visit closest to the middle of each follow-up window, found by ranking all visits.
WITH cells AS (
  SELECT c.*, p.parsed, regexp_replace(value, '^\s+|\s+$', '', 'g') AS t
  FROM current_cells c LEFT JOIN parse_dmy p ON p.text = c.value
  WHERE form = 'Recipient_Information' AND status > 0
), visits AS (
  SELECT patient_id, center, organ, document_id, min(parsed) FILTER (contains(field, 'DateFU')) AS visit_date,
    max(TRY_CAST(replace(t, ',', '.') AS DOUBLE)) FILTER (field = 'Kreatinin' AND regexp_full_match(t, '[0-9]+([.,][0-9]+)?')) AS creatinine,
    max(TRY_CAST(replace(t, ',', '.') AS DOUBLE)) FILTER (field = 'Tacrolimus_Spiegel' AND regexp_full_match(t, '[0-9]+([.,][0-9]+)?')) AS tacrolimus
  FROM cells GROUP BY patient_id, center, organ, document_id
), w AS (
  SELECT *, window_start + 28 AS target, row_number() OVER () AS n FROM milestone_windows
)
SELECT w.patient_id, w.center, w.organ, w.month, w.tx_date, w.target, v.document_id, v.visit_date,
  CAST(v.visit_date - w.target AS INTEGER) AS days_off,
  v.visit_date BETWEEN w.window_start AND w.window_end AS in_window, v.creatinine, v.tacrolimus
FROM w LEFT JOIN visits v ON v.patient_id IS NOT DISTINCT FROM w.patient_id AND v.center IS NOT DISTINCT FROM w.center
  AND v.organ IS NOT DISTINCT FROM w.organ AND v.visit_date >= w.tx_date
QUALIFY row_number() OVER (PARTITION BY w.n ORDER BY abs(v.visit_date - w.target), v.visit_date, v.document_id NULLS LAST) = 1
