-- uses: manifest_files, export_catalog
-- Distinct column layouts of each form.
SELECT f.form, f.header, count(*) AS files, count(DISTINCT f.export) AS exports,
  min(k.export_date) AS first_export_date, max(k.export_date) AS last_export_date
FROM manifest_files f LEFT JOIN export_catalog k USING (export)
WHERE f.kind = 'form' AND f.header IS NOT NULL GROUP BY f.form, f.header
