-- uses: transplant_dates, visit_number
-- Strict performance as of every month end from 2019-01-31 to 2024-06-30.
WITH ends AS (
  SELECT CAST(last_day(CAST(d AS DATE)) AS DATE) AS as_of
  FROM generate_series(DATE '2019-01-01', DATE '2024-06-01', INTERVAL 1 MONTH) g(d)
), w AS (
  SELECT t.patient_id, t.center, t.organ, t.tx_date, m.month,
    CAST(CAST(t.tx_date + to_months(m.month) AS DATE) - INTERVAL 28 DAY AS DATE) AS window_start,
    CAST(CAST(t.tx_date + to_months(m.month) AS DATE) + INTERVAL 28 DAY AS DATE) AS window_end
  FROM transplant_dates t, (SELECT unnest([3, 6, 9, 12]) AS month) m WHERE t.tx_date IS NOT NULL
), h AS (
  SELECT w.*, EXISTS (SELECT 1 FROM visit_number v
       WHERE v.patient_id IS NOT DISTINCT FROM w.patient_id AND v.center IS NOT DISTINCT FROM w.center
         AND v.organ IS NOT DISTINCT FROM w.organ AND v.visit_date BETWEEN w.window_start AND w.window_end) AS hit
  FROM w
), g AS (
  SELECT e.as_of, h.center, h.organ, CAST(h.month AS INTEGER) AS month,
    CAST(sum(CASE WHEN h.window_start >= h.tx_date AND h.window_end <= e.as_of AND h.hit THEN 1 ELSE 0 END) AS BIGINT) AS actual,
    CAST(sum(CASE WHEN h.window_start >= h.tx_date AND h.window_end <= e.as_of THEN 1 ELSE 0 END) AS BIGINT) AS due
  FROM ends e, h GROUP BY e.as_of, h.center, h.organ, h.month
)
SELECT as_of, center, organ, month, actual, due,
  CASE WHEN due <> 0 THEN (CASE WHEN 2 * ((10000 * actual) % due) > due THEN (10000 * actual) // due + 1
       WHEN 2 * ((10000 * actual) % due) < due THEN (10000 * actual) // due
       ELSE (10000 * actual) // due + ((10000 * actual) // due) % 2 END) / 100.0 END::DOUBLE AS performance
FROM g
