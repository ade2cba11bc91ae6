-- uses: followup_performance
-- Centres reporting follow-up per organ.
SELECT organ, count(*) AS n FROM followup_performance GROUP BY organ
