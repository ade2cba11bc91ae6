-- uses: export_catalog, manifest_files, form_records_wide, entry_state_scan, unfiltered_cells
-- The cell table: exports yielding at most one cell are dropped.
SELECT * FROM unfiltered_cells
WHERE export IN (SELECT export FROM unfiltered_cells GROUP BY export HAVING count(*) > 1)
