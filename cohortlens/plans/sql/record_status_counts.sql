-- uses: form_records_wide, export_catalog
-- Form lines per export, organ, form and status.
SELECT r.export, k.center, r.organ, r.form, r.status, count(*) AS lines
FROM form_records_wide r LEFT JOIN export_catalog k USING (export)
GROUP BY r.export, k.center, r.organ, r.form, r.status
