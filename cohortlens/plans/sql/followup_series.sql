-- uses: followup_performance
-- Due (SOLL) and done (IST) counts as a long series.
SELECT center, organ, 'SOLL' AS indicator, 3 AS month, due_3 AS patients, 1 AS position FROM followup_performance
UNION ALL SELECT center, organ, 'IST', 3, actual_3, 2 FROM followup_performance
UNION ALL SELECT center, organ, 'SOLL', 6, due_6, 1 FROM followup_performance
UNION ALL SELECT center, organ, 'IST', 6, actual_6, 2 FROM followup_performance
UNION ALL SELECT center, organ, 'SOLL', 9, due_9, 1 FROM followup_performance
UNION ALL SELECT center, organ, 'IST', 9, actual_9, 2 FROM followup_performance
UNION ALL SELECT center, organ, 'SOLL', 12, due_12, 1 FROM followup_performance
UNION ALL SELECT center, organ, 'IST', 12, actual_12, 2 FROM followup_performance
