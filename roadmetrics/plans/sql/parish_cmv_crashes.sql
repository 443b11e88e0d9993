-- CMV crashes per CMV class, parish as stored and year, over crashes of that severity class and parish code.
WITH num AS (
  SELECT crash_year AS year, parish_code, parish AS parish_name,
         CASE WHEN crash_severity_cmv_code = '100' THEN 'Fatal'
              WHEN crash_severity_cmv_code IN ('101', '102', '103') THEN 'Injury'
              WHEN crash_severity_cmv_code = '104' THEN 'PDO' END AS crash_type,
         SUM(crash_count) AS w, COUNT(*) AS n
  FROM fact_crash WHERE crash_year BETWEEN 2019 AND 2023 GROUP BY ALL
), den AS (
  SELECT crash_year AS year, parish_code,
         CASE WHEN crash_severity_code = '100' THEN 'Fatal'
              WHEN crash_severity_code IN ('101', '102', '103') THEN 'Injury'
              WHEN crash_severity_code = '104' THEN 'PDO' END AS crash_type,
         COUNT(*) AS d
  FROM fact_crash WHERE crash_year BETWEEN 2019 AND 2023 GROUP BY ALL
)
SELECT num.year, num.parish_code, num.parish_name, num.crash_type,
       CAST(CASE WHEN num.crash_type = 'Fatal' THEN num.w ELSE num.n END AS BIGINT) AS cmv_crashes,
       CASE WHEN den.d IS NULL THEN NULL
            ELSE CAST(((20000 * num.w + den.d) // (2 * den.d)) / 100.0 AS DECIMAL(10,2)) END AS cmv_pct
FROM num LEFT JOIN den ON den.year = num.year AND den.parish_code = num.parish_code AND den.crash_type = num.crash_type
WHERE num.crash_type IS NOT NULL AND (num.crash_type = 'Fatal' OR den.d IS NOT NULL)
