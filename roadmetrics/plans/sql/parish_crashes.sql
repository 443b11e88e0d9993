-- Crashes per class, parish as stored and year; PDO of unknown parishes dropped.
WITH c AS (
  SELECT crash_year, parish_code, parish, young_driver,
         CASE WHEN crash_severity_code = '100' THEN 'Fatal'
              WHEN crash_severity_code IN ('101', '102', '103') THEN 'Injury'
              WHEN crash_severity_code = '104' THEN 'PDO' END AS crash_type
  FROM fact_crash WHERE crash_year BETWEEN 2019 AND 2023
), s AS (
  SELECT crash_year AS year, parish_code, parish AS parish_name, crash_type,
         COUNT(*) AS n_all, SUM(CASE WHEN young_driver THEN 1 WHEN NOT young_driver THEN 0 END) AS n_young
  FROM c
  WHERE crash_type IS NOT NULL
    AND NOT (crash_type = 'PDO' AND (parish_code IS NULL OR parish_code = -1))
  GROUP BY ALL
)
SELECT year, parish_code, parish_name, crash_type, CAST(n_all AS BIGINT) AS crashes,
       CAST(n_young AS BIGINT) AS young_crashes,
       CAST(((20000 * n_young + n_all) // (2 * n_all)) / 100.0 AS DECIMAL(10,2)) AS young_pct
FROM s
