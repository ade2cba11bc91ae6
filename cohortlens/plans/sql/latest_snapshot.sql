-- uses: cell_table, export_catalog
-- Cells of each centre's most recent export that has any.
WITH chosen AS (
  SELECT center, arg_max(export, (export_date, export)) AS export FROM export_catalog
  WHERE center IS NOT NULL AND export_date IS NOT NULL AND export IN (SELECT export FROM cell_table) GROUP BY center
)
SELECT * FROM cell_table WHERE export IN (SELECT export FROM chosen)
