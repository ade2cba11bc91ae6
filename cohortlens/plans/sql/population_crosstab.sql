-- uses: population_counts
-- Patients per centre and organ as a matrix with totals.
WITH rows AS (
  SELECT center,
    CAST(coalesce(sum(n) FILTER (WHERE organ = 'Herz'), 0) AS BIGINT) AS Herz,
    CAST(coalesce(sum(n) FILTER (WHERE organ = 'Leber'), 0) AS BIGINT) AS Leber,
    CAST(coalesce(sum(n) FILTER (WHERE organ = 'Lunge'), 0) AS BIGINT) AS Lunge,
    CAST(coalesce(sum(n) FILTER (WHERE organ = 'Niere'), 0) AS BIGINT) AS Niere,
    CAST(coalesce(sum(n) FILTER (WHERE organ = 'Pankreas'), 0) AS BIGINT) AS Pankreas,
    CAST(coalesce(sum(n) FILTER (WHERE organ = 'Stammzellen'), 0) AS BIGINT) AS Stammzellen,
    CAST(coalesce(sum(n) FILTER (WHERE organ IS NULL), 0) AS BIGINT) AS unknown
  FROM population_counts GROUP BY center
)
SELECT center, Herz, Leber, Lunge, Niere, Pankreas, Stammzellen, unknown,
  Herz + Leber + Lunge + Niere + Pankreas + Stammzellen + unknown AS Total FROM rows
UNION ALL
SELECT 'Total', sum(Herz), sum(Leber), sum(Lunge), sum(Niere), sum(Pankreas), sum(Stammzellen), sum(unknown),
  sum(Herz + Leber + Lunge + Niere + Pankreas + Stammzellen + unknown) FROM rows HAVING count(*) > 0
