-- Row counts of every stored value of the code columns, with validity against the documented sets.
WITH v AS (
  SELECT 'fact_crash.crash_severity_code' AS column_name, crash_severity_code AS value,
         crash_severity_code IN ('100', '101', '102', '103', '104') AS ok FROM fact_crash
  UNION ALL SELECT 'fact_crash.crash_severity_cmv_code', crash_severity_cmv_code,
         crash_severity_cmv_code IN ('100', '101', '102', '103', '104') FROM fact_crash
  UNION ALL SELECT 'fact_person.injury_status_code', injury_status_code,
         injury_status_code IN ('100', '101', '102', '103', '104') FROM fact_person
  UNION ALL SELECT 'fact_person.person_type_code', person_type_code,
         person_type_code IN ('001', '002', '100', '200', '300') FROM fact_person
  UNION ALL SELECT 'fact_person.body_type_code', body_type_code, body_type_code IS NOT NULL FROM fact_person
  UNION ALL SELECT 'fact_dwi_arrest.dwi_code', dwi_code, dwi_code IN ('1', '2', '3', '4') FROM fact_dwi_arrest
)
SELECT column_name, value, COUNT(*) AS rows, COALESCE(bool_or(ok), FALSE) AS valid FROM v GROUP BY 1, 2
