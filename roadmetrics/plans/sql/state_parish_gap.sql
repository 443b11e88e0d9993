-- Statewide crashes per year and class minus those of roster parishes under their exact roster name.
WITH c AS (
  SELECT crash_year AS year, parish_code, parish,
         CASE WHEN crash_severity_code = '100' THEN 'Fatal' WHEN crash_severity_code IN ('101', '102', '103') THEN 'Injury'
              WHEN crash_severity_code = '104' THEN 'PDO' END AS crash_type
  FROM fact_crash WHERE crash_year BETWEEN 2019 AND 2023
), s AS (
  SELECT year, crash_type, COUNT(*) AS state_crashes,
         COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM ref_parish r WHERE r.parish_code = c.parish_code
                                        AND r.parish_description = c.parish)) AS parish_sum
  FROM c WHERE crash_type IS NOT NULL GROUP BY ALL
)
SELECT year, crash_type, state_crashes, parish_sum, state_crashes - parish_sum AS gap FROM s
