-- uses: transplant_dates, visit_number
-- Every visit of every transplant checked against every milestone window, as of 2024-07-01.
WITH pairs AS (
  SELECT t.patient_id, t.center, t.organ, t.tx_date, v.visit, v.visit_date
  FROM transplant_dates t LEFT JOIN visit_number v
    ON v.patient_id IS NOT DISTINCT FROM t.patient_id AND v.center IS NOT DISTINCT FROM t.center
   AND v.organ IS NOT DISTINCT FROM t.organ
), w AS (
  SELECT p.*, CAST(m.month AS INTEGER) AS month,
    CAST(CAST(p.tx_date + to_months(m.month) AS DATE) - INTERVAL 28 DAY AS DATE) AS window_start,
    CAST(CAST(p.tx_date + to_months(m.month) AS DATE) + INTERVAL 28 DAY AS DATE) AS window_end
  FROM pairs p, (SELECT unnest([3, 6, 9, 12]) AS month) m
), f AS (
  SELECT *, visit_date BETWEEN window_start AND window_end AS checked,
    window_start >= tx_date AND window_end <= DATE '2024-07-01' AS due
  FROM w
)
SELECT patient_id, center, organ, tx_date, visit, visit_date,
  CAST(DATE '2024-07-01' - tx_date AS INTEGER) AS tx_days, CAST(DATE '2024-07-01' - visit_date AS INTEGER) AS visit_days,
  month, window_start, window_end, checked, due,
  CASE WHEN checked IS NULL OR due IS NULL THEN NULL WHEN checked = due THEN 'ok'
       WHEN checked THEN 'not needed' ELSE 'not done' END AS verdict
FROM f
