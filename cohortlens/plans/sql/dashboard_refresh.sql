-- uses: population_counts, cumulative_enrolment, sample_marginals, followup_performance, missingness_by_form
-- Every figure of the dashboard as one long table.
SELECT 'population' AS section, center, organ, CAST(NULL AS VARCHAR) AS item, CAST(n AS DOUBLE) AS value FROM population_counts
UNION ALL
SELECT 'enrolment', center, NULL, strftime(week, '%Y-%m-%d'), cumulative FROM cumulative_enrolment
UNION ALL
SELECT kind, CASE dimension WHEN 'center' THEN value END, CASE dimension WHEN 'organ' THEN value END, sample_type, n
FROM sample_marginals
UNION ALL
SELECT 'followup', center, organ,
  unnest(['actual_3', 'due_3', 'performance_3', 'actual_6', 'due_6', 'performance_6',
          'actual_9', 'due_9', 'performance_9', 'actual_12', 'due_12', 'performance_12']),
  unnest([actual_3, due_3, performance_3, actual_6, due_6, performance_6,
          actual_9, due_9, performance_9, actual_12, due_12, performance_12]::DOUBLE[])
FROM followup_performance
UNION ALL
SELECT 'missingness', center, organ, form, missing_perc FROM missingness_by_form
