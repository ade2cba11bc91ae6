-- uses: cell_table
-- Missing share and completeness of mandatory cells per centre, organ, form and field.
WITH c AS (
  SELECT center, organ, form, field,
    CAST(count(*) FILTER (WHERE entry_state IS NOT NULL AND entry_state <> '3') AS BIGINT) AS ok,
    CAST(count(*) FILTER (WHERE entry_state IS NULL OR entry_state = '3') AS BIGINT) AS missing
  FROM cell_table WHERE status = 2 AND mandatory = 'Ja' GROUP BY center, organ, form, field
)
SELECT center, organ, form, CASE WHEN contains(replace(replace(form, '_Reci', 'Reci'), '_', ' '), 'AntiInf') THEN 'Antinfectiouse prophylaxis'
       WHEN contains(replace(replace(form, '_Reci', 'Reci'), '_', ' '), 'Bacteri') THEN 'Bacterial complications'
       WHEN contains(replace(replace(form, '_Reci', 'Reci'), '_', ' '), 'Parasi') THEN 'Parasite complications'
       ELSE replace(replace(form, '_Reci', 'Reci'), '_', ' ') END AS form_label, field, ok, missing,
  100.0::DOUBLE * missing / (ok + missing) AS missing_perc, 100.0::DOUBLE * ok / (ok + missing) AS complete_perc
FROM c
