-- uses: current_cells, parse_dmy, transplant_dates
-- Missing mandatory cells and impossible dates of the current final records.
WITH final AS (
  SELECT c.*, p.parsed AS date,
    c.form IN ('General_information', 'Recipient_Information')
      AND (contains(c.field, 'TxDate') OR contains(c.field, 'DateFU')) AS is_date
  FROM current_cells c LEFT JOIN parse_dmy p ON p.text = c.value WHERE c.status = 2
), found AS (
  SELECT *, 'missing' AS problem FROM final WHERE mandatory = 'Ja' AND (entry_state IS NULL OR entry_state = '3')
  UNION ALL
  SELECT *, 'unreadable date' FROM final WHERE is_date AND value IS NOT NULL AND date IS NULL
  UNION ALL
  SELECT *, 'after export' FROM final WHERE is_date AND date > export_date
  UNION ALL
  SELECT f.*, 'before transplant' FROM final f JOIN transplant_dates t
    ON t.patient_id IS NOT DISTINCT FROM f.patient_id AND t.center IS NOT DISTINCT FROM f.center
   AND t.organ IS NOT DISTINCT FROM f.organ
  WHERE f.is_date AND NOT contains(f.field, 'TxDate') AND f.date < t.tx_date
)
SELECT DISTINCT center, organ, form, patient_id, document_id, field, value, problem FROM found
