-- uses: cell_table
-- Distinct enrolled patients per export and organ.
SELECT export, any_value(export_date) AS export_date, any_value(center) AS center, organ, count(DISTINCT patient_id) AS n
FROM cell_table WHERE form = 'General_information' GROUP BY export, organ
