-- uses: form_records_wide
-- Documents on more than one live line of a file.
SELECT export, path, patient_id, document_id, count(*) AS lines, count(DISTINCT container) AS containers,
  count(DISTINCT cells) = 1 AS identical
FROM form_records_wide WHERE status >= 0
GROUP BY export, path, patient_id, document_id HAVING count(*) > 1
