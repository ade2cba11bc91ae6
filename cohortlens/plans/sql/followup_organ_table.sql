-- uses: followup_performance
-- Kidney follow-up table by centre with each performance scaled between the worst and best centre.
WITH p AS (SELECT * FROM followup_performance WHERE organ = 'Niere')
SELECT center, organ,
  actual_3, due_3, performance_3, CASE WHEN performance_3 IS NOT NULL AND (SELECT max(performance_3) FROM p) <> (SELECT min(performance_3) FROM p) THEN (performance_3 - (SELECT min(performance_3) FROM p)) / ((SELECT max(performance_3) FROM p) - (SELECT min(performance_3) FROM p)) END AS score_3,
  actual_6, due_6, performance_6, CASE WHEN performance_6 IS NOT NULL AND (SELECT max(performance_6) FROM p) <> (SELECT min(performance_6) FROM p) THEN (performance_6 - (SELECT min(performance_6) FROM p)) / ((SELECT max(performance_6) FROM p) - (SELECT min(performance_6) FROM p)) END AS score_6,
  actual_9, due_9, performance_9, CASE WHEN performance_9 IS NOT NULL AND (SELECT max(performance_9) FROM p) <> (SELECT min(performance_9) FROM p) THEN (performance_9 - (SELECT min(performance_9) FROM p)) / ((SELECT max(performance_9) FROM p) - (SELECT min(performance_9) FROM p)) END AS score_9,
  actual_12, due_12, performance_12, CASE WHEN performance_12 IS NOT NULL AND (SELECT max(performance_12) FROM p) <> (SELECT min(performance_12) FROM p) THEN (performance_12 - (SELECT min(performance_12) FROM p)) / ((SELECT max(performance_12) FROM p) - (SELECT min(performance_12) FROM p)) END AS score_12
FROM p
