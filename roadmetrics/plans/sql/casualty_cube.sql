-- Every total counted by itself from all rows.
WITH crash AS (
  SELECT crash_pk, parish_code AS code, strftime(crash_date, '%Y-%m') AS month, CAST(year(crash_date) AS VARCHAR) AS y, quarter(crash_date) AS q,
    CASE WHEN crash_severity_code = '100' THEN 'Fatal' WHEN crash_severity_code IN ('101', '102', '103') THEN 'Injury'
         WHEN crash_severity_code = '104' THEN 'PDO' ELSE 'Other' END AS class
  FROM fact_crash
), total AS (
  SELECT crash_pk, level, CASE WHEN level = 'parish' THEN code END AS parish_code, period, crash_type
  FROM crash, (SELECT unnest(['state', 'parish']) AS level), unnest([month, y || '-Q' || q, y, 'all']) AS p(period), unnest([class, 'All']) AS t(crash_type)
  WHERE level = 'state' OR code IN (SELECT parish_code FROM ref_parish)
)
SELECT level, total.parish_code, (SELECT any_value(parish_description) FROM ref_parish r WHERE r.parish_code = total.parish_code) AS parish_name, period, crash_type,
  count(DISTINCT crash_pk) AS crashes,
  count(DISTINCT person_pk) FILTER (injury_status_code = '100') AS killed,
  count(DISTINCT person_pk) FILTER (injury_status_code IN ('101', '102', '103')) AS injured,
  count(DISTINCT vehicle_sk) AS vehicles
FROM total LEFT JOIN fact_person ON crash_sk = crash_pk
GROUP BY level, total.parish_code, period, crash_type
