-- Stored parish names not exactly on the roster, and whether trim and case would match one.
WITH n AS (
  SELECT 'crash' AS source, parish AS name FROM fact_crash
  UNION ALL SELECT 'arrest', parish FROM fact_dwi_arrest
), c AS (SELECT source, name, COUNT(*) AS rows FROM n GROUP BY ALL)
SELECT source, name, rows,
       COALESCE(EXISTS (SELECT 1 FROM ref_parish r WHERE lower(trim(r.parish_description)) = lower(trim(c.name))), FALSE)
         AND name IS NOT NULL AS near_match
FROM c WHERE name IS NULL OR name NOT IN (SELECT parish_description FROM ref_parish)
