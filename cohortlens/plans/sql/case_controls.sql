-- uses: observed_spans
-- Nearest four transplants in time that stayed free of complications for longer.
SELECT patient_id, center, organ, tx_date, case_day, CAST(rank AS INTEGER) AS rank, control_patient_id, control_center, control_tx_date,
  CAST(days_apart AS INTEGER) AS days_apart
FROM (
  SELECT c.patient_id, c.center, c.organ, c.tx_date, c.day AS case_day, o.patient_id AS control_patient_id, o.center AS control_center,
    o.tx_date AS control_tx_date, abs(o.tx_date - c.tx_date) AS days_apart,
    row_number() OVER (PARTITION BY c.patient_id, c.center, c.organ
      ORDER BY abs(o.tx_date - c.tx_date), o.patient_id NULLS LAST, o.center NULLS LAST) AS rank
  FROM observed_spans c JOIN observed_spans o
    ON o.organ IS NOT DISTINCT FROM c.organ AND o.patient_id IS DISTINCT FROM c.patient_id AND o.day > c.day
  WHERE c.event AND c.type = 'any' AND o.type = 'any'
) WHERE rank <= 4
