-- uses: cell_table, parse_dmy
-- Transplant and visit date cells of started records of the general and recipient forms.
SELECT c.patient_id, c.center, c.organ,
  CASE WHEN contains(c.field, 'TxDate') THEN 'TxDate' ELSE 'DateFU' END AS key,
  c.value, p.parsed AS date
FROM cell_table c LEFT JOIN parse_dmy p ON p.text = c.value
WHERE c.form IN ('General_information', 'Recipient_Information') AND c.status > 0
  AND (contains(c.field, 'TxDate') OR contains(c.field, 'DateFU'))
