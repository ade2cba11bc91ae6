-- uses: cell_table
-- Distinct date texts of the cell table with their day-first parse.
WITH texts AS (
  SELECT value AS text FROM cell_table
  WHERE (contains(field, 'TxDate') OR contains(field, 'DateFU')) AND value IS NOT NULL
  UNION
  SELECT entry_date FROM cell_table WHERE entry_date IS NOT NULL
), parts AS (
  SELECT text, regexp_replace(text, '^\s+|\s+$', '', 'g') AS t FROM texts
), split AS (
  SELECT text,
    regexp_full_match(t, '(?s)([0-9]{1,2})[./-]([0-9]{1,2})[./-]([0-9]{4}|[0-9]{2})( .*)?') AS ok,
    regexp_extract(t, '^([0-9]{1,2})[./-]([0-9]{1,2})[./-]([0-9]{4}|[0-9]{2})', 1) AS d,
    regexp_extract(t, '^([0-9]{1,2})[./-]([0-9]{1,2})[./-]([0-9]{4}|[0-9]{2})', 2) AS m,
    regexp_extract(t, '^([0-9]{1,2})[./-]([0-9]{1,2})[./-]([0-9]{4}|[0-9]{2})', 3) AS y
  FROM parts
)
SELECT text,
  CASE WHEN ok THEN CAST(try_strptime(
    (CASE WHEN length(y) = 4 THEN y WHEN CAST(y AS INTEGER) >= 69 THEN '19' || y ELSE '20' || y END)
    || '-' || lpad(m, 2, '0') || '-' || lpad(d, 2, '0'), '%Y-%m-%d') AS DATE) END AS parsed
FROM split
