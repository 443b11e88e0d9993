-- The state and each roster parish with driver rows in the report years.
SELECT 'state' AS level, 'state' AS area
UNION ALL
SELECT DISTINCT 'parish', r.parish_description FROM ref_parish r
WHERE EXISTS (SELECT 1 FROM fact_parish_normalized_data d WHERE d.parish_code = r.parish_code AND d.year BETWEEN 2019 AND 2023)
