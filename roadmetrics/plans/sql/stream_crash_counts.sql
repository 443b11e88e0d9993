-- End state of the running crash counts: every crash of a class, all years
-- and parishes, and those flagged for alcohol.
SELECT crash_year AS year, crash_type, COUNT(*) AS crashes,
       COUNT(*) FILTER (WHERE predicted_alcohol) AS alcohol_crashes
FROM (
  SELECT crash_year, predicted_alcohol,
         CASE WHEN crash_severity_code = '100' THEN 'Fatal'
              WHEN crash_severity_code IN ('101', '102', '103') THEN 'Injury'
              WHEN crash_severity_code = '104' THEN 'PDO' END AS crash_type
  FROM fact_crash
) c
WHERE crash_type IS NOT NULL
GROUP BY crash_year, crash_type
