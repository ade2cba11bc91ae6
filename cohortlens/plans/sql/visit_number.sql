-- uses: followup_dates
-- Visits numbered per patient by date, centre, organ and value.
SELECT patient_id, center, organ, value, date AS visit_date,
  row_number() OVER (PARTITION BY patient_id ORDER BY date ASC NULLS LAST, center ASC NULLS LAST,
                     organ ASC NULLS LAST, value ASC NULLS LAST) AS visit
FROM followup_dates WHERE key = 'DateFU'
