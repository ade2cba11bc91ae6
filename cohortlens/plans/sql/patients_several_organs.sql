-- uses: cell_table
-- Patients with two or more organs at one centre.
SELECT patient_id, center, count(*) AS n, coalesce(list_sort(list(organ) FILTER (WHERE organ IS NOT NULL)), []::VARCHAR[]) AS organs
FROM (SELECT DISTINCT patient_id, center, organ FROM cell_table WHERE form = 'General_information')
GROUP BY patient_id, center HAVING count(*) >= 2
