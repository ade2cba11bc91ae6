-- uses: milestone_windows, visit_number
-- Strict performance: every dated transplant counts, a visit only for a due milestone.
WITH f AS (
  SELECT w.center, w.organ, w.month, CAST(w.due AS BIGINT) AS due,
    CAST(w.due AND EXISTS (SELECT 1 FROM visit_number v
       WHERE v.patient_id IS NOT DISTINCT FROM w.patient_id AND v.center IS NOT DISTINCT FROM w.center
         AND v.organ IS NOT DISTINCT FROM w.organ AND v.visit_date BETWEEN w.window_start AND w.window_end) AS BIGINT) AS actual
  FROM milestone_windows w
), s AS (
SELECT center, organ,
  CAST(coalesce(sum(CASE WHEN month = 3 THEN actual END), 0) AS BIGINT) AS actual_3,
  CAST(coalesce(sum(CASE WHEN month = 3 THEN due END), 0) AS BIGINT) AS due_3,
  CAST(coalesce(sum(CASE WHEN month = 6 THEN actual END), 0) AS BIGINT) AS actual_6,
  CAST(coalesce(sum(CASE WHEN month = 6 THEN due END), 0) AS BIGINT) AS due_6,
  CAST(coalesce(sum(CASE WHEN month = 9 THEN actual END), 0) AS BIGINT) AS actual_9,
  CAST(coalesce(sum(CASE WHEN month = 9 THEN due END), 0) AS BIGINT) AS due_9,
  CAST(coalesce(sum(CASE WHEN month = 12 THEN actual END), 0) AS BIGINT) AS actual_12,
  CAST(coalesce(sum(CASE WHEN month = 12 THEN due END), 0) AS BIGINT) AS due_12
  FROM f GROUP BY center, organ
)
SELECT center, organ,
  actual_3, due_3, CASE WHEN due_3 <> 0 THEN (CASE WHEN 2 * ((10000 * actual_3) % due_3) > due_3 THEN (10000 * actual_3) // due_3 + 1 WHEN 2 * ((10000 * actual_3) % due_3) < due_3 THEN (10000 * actual_3) // due_3 ELSE (10000 * actual_3) // due_3 + ((10000 * actual_3) // due_3) % 2 END) / 100.0 END::DOUBLE AS performance_3,
  actual_6, due_6, CASE WHEN due_6 <> 0 THEN (CASE WHEN 2 * ((10000 * actual_6) % due_6) > due_6 THEN (10000 * actual_6) // due_6 + 1 WHEN 2 * ((10000 * actual_6) % due_6) < due_6 THEN (10000 * actual_6) // due_6 ELSE (10000 * actual_6) // due_6 + ((10000 * actual_6) // due_6) % 2 END) / 100.0 END::DOUBLE AS performance_6,
  actual_9, due_9, CASE WHEN due_9 <> 0 THEN (CASE WHEN 2 * ((10000 * actual_9) % due_9) > due_9 THEN (10000 * actual_9) // due_9 + 1 WHEN 2 * ((10000 * actual_9) % due_9) < due_9 THEN (10000 * actual_9) // due_9 ELSE (10000 * actual_9) // due_9 + ((10000 * actual_9) // due_9) % 2 END) / 100.0 END::DOUBLE AS performance_9,
  actual_12, due_12, CASE WHEN due_12 <> 0 THEN (CASE WHEN 2 * ((10000 * actual_12) % due_12) > due_12 THEN (10000 * actual_12) // due_12 + 1 WHEN 2 * ((10000 * actual_12) % due_12) < due_12 THEN (10000 * actual_12) // due_12 ELSE (10000 * actual_12) // due_12 + ((10000 * actual_12) // due_12) % 2 END) / 100.0 END::DOUBLE AS performance_12
FROM s
