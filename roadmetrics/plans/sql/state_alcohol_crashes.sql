-- Alcohol-flagged crashes statewide per year in four overlapping cohorts.
WITH c AS (
  SELECT crash_year AS year, crash_severity_code AS sev, COALESCE(young_driver, FALSE) AS young
  FROM fact_crash WHERE crash_year BETWEEN 2019 AND 2023 AND predicted_alcohol
), cohorts AS (
  SELECT year, 'Fatal' AS crash_type FROM c WHERE sev = '100'
  UNION ALL SELECT year, 'Injury' FROM c WHERE sev IN ('101', '102', '103')
  UNION ALL SELECT year, 'Fatal_young' FROM c WHERE sev = '100' AND young
  UNION ALL SELECT year, 'Injury_young' FROM c WHERE sev IN ('101', '102', '103') AND young
)
SELECT year, crash_type, CAST(COUNT(*) AS BIGINT) AS alcohol_crashes FROM cohorts GROUP BY ALL
