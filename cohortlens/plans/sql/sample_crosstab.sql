-- uses: sample_marginals
-- Sample types by organ per kind with totals.
WITH rows AS (
  SELECT kind, sample_type,
    CAST(coalesce(sum(n) FILTER (WHERE value = 'Herz'), 0) AS BIGINT) AS Herz,
    CAST(coalesce(sum(n) FILTER (WHERE value = 'Leber'), 0) AS BIGINT) AS Leber,
    CAST(coalesce(sum(n) FILTER (WHERE value = 'Lunge'), 0) AS BIGINT) AS Lunge,
    CAST(coalesce(sum(n) FILTER (WHERE value = 'Niere'), 0) AS BIGINT) AS Niere,
    CAST(coalesce(sum(n) FILTER (WHERE value = 'Pankreas'), 0) AS BIGINT) AS Pankreas,
    CAST(coalesce(sum(n) FILTER (WHERE value = 'Stammzellen'), 0) AS BIGINT) AS Stammzellen
  FROM sample_marginals WHERE dimension = 'organ' GROUP BY kind, sample_type
)
SELECT kind, sample_type, Herz, Leber, Lunge, Niere, Pankreas, Stammzellen,
  Herz + Leber + Lunge + Niere + Pankreas + Stammzellen AS Total FROM rows
UNION ALL
SELECT kind, 'Total', sum(Herz), sum(Leber), sum(Lunge), sum(Niere), sum(Pankreas), sum(Stammzellen),
  sum(Herz + Leber + Lunge + Niere + Pankreas + Stammzellen) FROM rows GROUP BY kind
