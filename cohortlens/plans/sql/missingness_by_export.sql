-- uses: cell_table
-- Missing share of mandatory cells of final records per export, organ and form.
WITH c AS (
  SELECT export, organ, form, any_value(export_date) AS export_date, any_value(center) AS center,
    CAST(count(*) FILTER (WHERE entry_state IS NOT NULL AND entry_state <> '3') AS BIGINT) AS ok,
    CAST(count(*) FILTER (WHERE entry_state IS NULL OR entry_state = '3') AS BIGINT) AS missing
  FROM cell_table WHERE status = 2 AND mandatory = 'Ja' GROUP BY export, organ, form
)
SELECT export, export_date, center, organ, form, ok, missing, 100.0::DOUBLE * missing / (ok + missing) AS missing_perc
FROM c
