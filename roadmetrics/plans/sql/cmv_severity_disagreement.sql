-- CMV crashes whose CMV class differs from the severity class, by year and class pair.
WITH c AS (
  SELECT crash_year,
         CASE WHEN crash_severity_code = '100' THEN 'Fatal' WHEN crash_severity_code IN ('101', '102', '103') THEN 'Injury'
              WHEN crash_severity_code = '104' THEN 'PDO' ELSE 'Other' END AS severity_class,
         CASE WHEN crash_severity_cmv_code = '100' THEN 'Fatal' WHEN crash_severity_cmv_code IN ('101', '102', '103') THEN 'Injury'
              WHEN crash_severity_cmv_code = '104' THEN 'PDO' ELSE 'Other' END AS cmv_class
  FROM fact_crash WHERE crash_severity_cmv_code IS NOT NULL
)
SELECT crash_year, severity_class, cmv_class, COUNT(*) AS crashes FROM c
WHERE severity_class <> cmv_class GROUP BY ALL
