-- uses: followup_dates
-- Earliest valid transplant date per patient, centre and organ.
SELECT patient_id, center, organ, min(date) AS tx_date FROM followup_dates WHERE key = 'TxDate'
GROUP BY patient_id, center, organ
