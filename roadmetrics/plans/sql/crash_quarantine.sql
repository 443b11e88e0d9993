-- Crashes failing a check, with the first rule they fail: severity code, parish
-- code, CMV severity code, then crash year against the year of the crash date.
SELECT crash_pk, reason FROM (
  SELECT c.crash_pk,
         CASE WHEN c.crash_severity_code IS NULL
                   OR c.crash_severity_code NOT IN ('100', '101', '102', '103', '104') THEN 'severity'
              WHEN c.parish_code IS NULL OR (c.parish_code <> -1 AND r.parish_code IS NULL) THEN 'parish'
              WHEN c.crash_severity_cmv_code IS NOT NULL
                   AND c.crash_severity_cmv_code NOT IN ('100', '101', '102', '103', '104') THEN 'cmv'
              WHEN c.crash_year <> year(c.crash_date) THEN 'year' END AS reason
  FROM fact_crash c LEFT JOIN ref_parish r ON r.parish_code = c.parish_code
) q
WHERE reason IS NOT NULL
