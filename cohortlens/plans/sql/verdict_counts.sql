-- uses: followup_visits
-- Verdicts per centre, organ and milestone; a null patient id counts as one patient.
SELECT center, organ, month, verdict, count(*) AS entries,
  count(DISTINCT patient_id) + max(CASE WHEN patient_id IS NULL THEN 1 ELSE 0 END) AS patients
FROM followup_visits GROUP BY center, organ, month, verdict
