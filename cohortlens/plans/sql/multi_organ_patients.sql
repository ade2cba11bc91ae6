-- uses: cell_table
-- Patients with exactly two organs at one centre.
SELECT patient_id, center, count(*) AS n
FROM (SELECT DISTINCT patient_id, center, organ FROM cell_table WHERE form = 'General_information')
GROUP BY patient_id, center HAVING count(*) = 2
