-- uses: transplant_dates
-- Follow-up windows (anchor +- 28 days) of every dated transplant, as of 2024-07-01.
WITH w AS (
  SELECT t.patient_id, t.center, t.organ, t.tx_date, m.month,
    CAST(t.tx_date + to_months(m.month) AS DATE) AS anchor
  FROM transplant_dates t, (SELECT unnest([3, 6, 9, 12]) AS month) m
  WHERE t.tx_date IS NOT NULL
)
SELECT patient_id, center, organ, tx_date, CAST(month AS INTEGER) AS month,
  CAST(anchor - INTERVAL 28 DAY AS DATE) AS window_start, CAST(anchor + INTERVAL 28 DAY AS DATE) AS window_end,
  CAST(anchor - INTERVAL 28 DAY AS DATE) >= tx_date AND CAST(anchor + INTERVAL 28 DAY AS DATE) <= DATE '2024-07-01' AS due
FROM w
