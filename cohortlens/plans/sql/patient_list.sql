-- uses: cell_table
-- Distinct patient, centre and organ.
SELECT DISTINCT patient_id, center, organ FROM cell_table
