-- Crash counts for every roster area x report year x class; counts 0 without a row, shares kept.
WITH c AS (
  SELECT crash_year AS year, parish_code, parish, young_driver,
         CASE WHEN crash_severity_code = '100' THEN 'Fatal' WHEN crash_severity_code IN ('101', '102', '103') THEN 'Injury'
              WHEN crash_severity_code = '104' THEN 'PDO' END AS crash_type
  FROM fact_crash WHERE crash_year BETWEEN 2019 AND 2023
), parish AS (
  SELECT 'parish' AS level, parish AS area, year, crash_type, COUNT(*) AS n,
         SUM(CASE WHEN young_driver THEN 1 WHEN NOT young_driver THEN 0 END) AS y
  FROM c WHERE crash_type IS NOT NULL AND NOT (crash_type = 'PDO' AND (parish_code IS NULL OR parish_code = -1))
  GROUP BY parish, year, crash_type
), state AS (
  SELECT 'state' AS level, 'state' AS area, year, crash_type, COUNT(*) AS n,
         SUM(CASE WHEN young_driver THEN 1 WHEN NOT young_driver THEN 0 END) AS y
  FROM c WHERE crash_type IS NOT NULL GROUP BY year, crash_type
), v AS (SELECT * FROM parish UNION ALL SELECT * FROM state),
areas AS (
  SELECT 'state' AS level, 'state' AS area
  UNION ALL SELECT DISTINCT 'parish', r.parish_description FROM ref_parish r
  WHERE EXISTS (SELECT 1 FROM fact_parish_normalized_data d WHERE d.parish_code = r.parish_code AND d.year BETWEEN 2019 AND 2023)
), spine AS (
  SELECT a.level, a.area, CAST(y.range AS INTEGER) AS year, t.crash_type
  FROM areas a CROSS JOIN range(2019, 2024) y CROSS JOIN (VALUES ('Fatal'), ('Injury'), ('PDO')) t(crash_type)
)
SELECT s.level, s.area, s.year, s.crash_type,
       CAST(COALESCE(v.n, 0) AS BIGINT) AS crashes,
       CAST(CASE WHEN v.n IS NULL THEN 0 ELSE v.y END AS BIGINT) AS young_crashes,
       CASE WHEN v.n IS NULL OR v.y IS NULL THEN NULL
            ELSE CAST(((20000 * v.y + v.n) // (2 * v.n)) / 100.0 AS DECIMAL(10,2)) END AS young_pct
FROM spine s LEFT JOIN v ON v.level = s.level AND v.area = s.area AND v.year = s.year AND v.crash_type = s.crash_type
