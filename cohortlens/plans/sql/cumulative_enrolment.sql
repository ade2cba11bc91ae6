-- uses: cell_table, parse_dmy
-- Weekly enrolments per centre (weeks from Sunday) and their running total.
WITH e AS (SELECT DISTINCT patient_id, organ, center, entry_date FROM cell_table WHERE form = 'General_information'),
w AS (
  SELECT e.center, CAST(p.parsed - CAST(dayofweek(p.parsed) AS INTEGER) AS DATE) AS week
  FROM e LEFT JOIN parse_dmy p ON p.text = e.entry_date
), a AS (SELECT center, week, count(*) AS added FROM w GROUP BY center, week)
SELECT center, week, added,
  CAST(sum(added) OVER (PARTITION BY center ORDER BY week ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative
FROM a
