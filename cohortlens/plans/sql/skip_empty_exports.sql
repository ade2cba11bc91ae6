-- uses: unfiltered_cells, manifest_files
-- Cells per export, whether it is kept, and its person files.
WITH n AS (SELECT DISTINCT export FROM export_files),
c AS (SELECT export, count(*) AS cells FROM unfiltered_cells GROUP BY export),
p AS (SELECT export, count(*) AS person_files FROM manifest_files
      WHERE kind = 'person' AND NOT contains(path, 'LabBio') GROUP BY export)
SELECT n.export, coalesce(c.cells, 0) AS cells, coalesce(c.cells, 0) > 1 AS kept, coalesce(p.person_files, 0) AS person_files
FROM n LEFT JOIN c USING (export) LEFT JOIN p USING (export)
