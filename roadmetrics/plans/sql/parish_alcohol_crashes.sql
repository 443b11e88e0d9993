-- Alcohol-flagged crashes per parish as stored and year, in four overlapping cohorts.
WITH c AS (
  SELECT crash_year AS year, parish_code, parish AS parish_name, crash_severity_code AS sev,
         COALESCE(young_driver, FALSE) AS young
  FROM fact_crash WHERE crash_year BETWEEN 2019 AND 2023 AND predicted_alcohol
), cohorts AS (
  SELECT year, parish_code, parish_name, 'Fatal' AS crash_type FROM c WHERE sev = '100'
  UNION ALL SELECT year, parish_code, parish_name, 'Injury' FROM c WHERE sev IN ('101', '102', '103')
  UNION ALL SELECT year, parish_code, parish_name, 'Fatal_young' FROM c WHERE sev = '100' AND young
  UNION ALL SELECT year, parish_code, parish_name, 'Injury_young' FROM c WHERE sev IN ('101', '102', '103') AND young
)
SELECT year, parish_code, parish_name, crash_type, CAST(COUNT(*) AS BIGINT) AS alcohol_crashes
FROM cohorts GROUP BY ALL
