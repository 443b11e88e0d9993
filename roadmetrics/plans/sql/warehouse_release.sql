-- Rows of crashes, persons and arrests by the first reason to reject them.
WITH crash AS (
  SELECT crash_pk,
    CASE WHEN crash_severity_code IS NULL OR crash_severity_code NOT IN ('100', '101', '102', '103', '104') THEN 'severity'
         WHEN parish_code IS NULL OR (parish_code <> -1 AND parish_code NOT IN (SELECT parish_code FROM ref_parish)) THEN 'parish'
         WHEN crash_severity_cmv_code NOT IN ('100', '101', '102', '103', '104') THEN 'cmv'
         WHEN crash_year <> year(crash_date) THEN 'year'
         ELSE 'published' END AS reason
  FROM fact_crash
), person AS (
  SELECT CASE WHEN copy > 1 THEN 'repeat' WHEN c.crash_pk IS NULL THEN 'orphan'
              WHEN c.reason <> 'published' THEN 'rejected crash' ELSE 'published' END AS reason
  FROM (SELECT *, row_number() OVER (PARTITION BY person_pk, crash_sk, vehicle_sk, crash_year, parish_code, injury_status_code,
          person_type_code, body_type_code, non_restraint_person, etl_load_ts) AS copy FROM fact_person) p
  LEFT JOIN crash c ON c.crash_pk = p.crash_sk
), arrest AS (
  SELECT CASE WHEN row_number() OVER (PARTITION BY arrest_pk) > 1 THEN 'repeat' ELSE 'published' END AS reason FROM fact_dwi_arrest
)
SELECT 'fact_crash' AS table_name, reason, count(*) AS "rows" FROM crash GROUP BY ALL
UNION ALL SELECT 'fact_person', reason, count(*) FROM person GROUP BY ALL
UNION ALL SELECT 'fact_dwi_arrest', reason, count(*) FROM arrest GROUP BY ALL
