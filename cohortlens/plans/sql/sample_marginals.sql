-- uses: sample_records
-- Final samples by type per centre and per organ.
WITH f AS (
  SELECT kind, coalesce(sample_type, 'keine Angabe') AS sample_type, center, organ FROM sample_records
  WHERE status = 2 AND center IS NOT NULL AND organ IS NOT NULL
)
SELECT kind, sample_type, 'center' AS dimension, center AS value, count(*) AS n FROM f GROUP BY kind, sample_type, center
UNION ALL
SELECT kind, sample_type, 'organ', organ, count(*) FROM f GROUP BY kind, sample_type, organ
