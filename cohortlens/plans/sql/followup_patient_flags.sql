-- uses: followup_visits
-- Per transplant with a dated visit and milestone: any visit in the window, any due.
SELECT patient_id, center, organ, month,
  CAST(bool_or(checked) AS BIGINT) AS actual, CAST(bool_or(due) AS BIGINT) AS due
FROM followup_visits WHERE tx_date IS NOT NULL AND visit_date IS NOT NULL
GROUP BY patient_id, center, organ, month
