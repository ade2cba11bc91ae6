-- uses: sample_marginals
-- Final samples per kind.
SELECT kind, CAST(sum(n) AS BIGINT) AS n FROM sample_marginals WHERE dimension = 'center' GROUP BY kind
