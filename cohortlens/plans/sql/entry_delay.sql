-- uses: cell_table, parse_dmy
-- Days from transplants and visits to their entry.
WITH d AS (
  SELECT DISTINCT c.center, c.organ, CASE WHEN contains(c.field, 'TxDate') THEN 'TxDate' ELSE 'DateFU' END AS key,
    c.patient_id, c.document_id, e.parsed AS event, n.parsed AS entered
  FROM cell_table c JOIN parse_dmy e ON e.text = c.value JOIN parse_dmy n ON n.text = c.entry_date
  WHERE c.form IN ('General_information', 'Recipient_Information') AND c.status > 0
    AND (contains(c.field, 'TxDate') OR contains(c.field, 'DateFU')) AND e.parsed IS NOT NULL AND n.parsed IS NOT NULL
)
SELECT center, organ, key, CAST(year(event) AS INTEGER) AS year, count(*) AS entries,
  count(*) FILTER (entered < event) AS early, CAST(median(entered - event) AS DOUBLE) AS median_days,
  CAST(quantile_disc(entered - event, 0.9) AS INTEGER) AS p90_days
FROM d GROUP BY ALL
