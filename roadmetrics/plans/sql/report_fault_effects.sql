-- Printed counts beside those without repeated records and mistyped parishes, record by record.
WITH roster AS (SELECT DISTINCT parish_code, parish_description AS name, lower(trim(parish_description)) AS plain FROM ref_parish),
once AS (SELECT plain, min(name) AS name FROM roster GROUP BY plain HAVING count(DISTINCT parish_code) = 1),
crash AS (
  SELECT c.*, coalesce(r.name, o.name) AS repaired FROM fact_crash c LEFT JOIN roster r USING (parish_code)
  LEFT JOIN once o ON o.plain = lower(trim(c.parish, chr(160) || ' '))
), person AS (
  SELECT *, row_number() OVER (PARTITION BY person_pk, crash_sk, vehicle_sk, crash_year, parish_code, injury_status_code,
    person_type_code, body_type_code, non_restraint_person, etl_load_ts) = 1 AS first FROM fact_person
), record AS (
  SELECT crash_year AS year, parish, repaired, true AS first,
    CASE WHEN crash_severity_code = '100' THEN 'fatal_crashes' WHEN crash_severity_code IN ('101', '102', '103') THEN 'injury_crashes'
         WHEN crash_severity_code = '104' THEN 'pdo_crashes' END AS measure,
    crash_severity_code <> '104' OR coalesce(parish_code, -1) <> -1 AS printed
  FROM crash
  UNION ALL
  SELECT p.crash_year, c.parish, c.repaired, p.first,
    CASE WHEN injury_status_code = '100' THEN 'deaths' WHEN injury_status_code IN ('101', '102', '103') THEN 'injuries' END, true
  FROM person p JOIN crash c ON c.crash_pk = p.crash_sk
  UNION ALL
  SELECT arrest_year, parish, o.name, row_number() OVER (PARTITION BY arrest_pk) = 1, CASE WHEN dwi_code IN ('2', '3') THEN 'dwi_arrests' END, true
  FROM fact_dwi_arrest a LEFT JOIN once o ON o.plain = lower(trim(a.parish, chr(160) || ' '))
), counted AS (
  SELECT 'state' AS level, 'state' AS area, year, measure, count(*) AS stored, count(*) FILTER (first) AS mended FROM record GROUP BY ALL
  UNION ALL SELECT 'parish', parish, year, measure, count(*), 0 FROM record WHERE printed GROUP BY ALL
  UNION ALL SELECT 'parish', repaired, year, measure, 0, count(*) FROM record WHERE first GROUP BY ALL
), area AS (
  SELECT 'state' AS level, 'state' AS area UNION ALL SELECT DISTINCT 'parish', name FROM roster
), cell AS (
  SELECT level, area, year, measure FROM area, (SELECT unnest(range(2019, 2024)) AS year),
    (SELECT unnest(['fatal_crashes', 'injury_crashes', 'pdo_crashes', 'deaths', 'injuries', 'dwi_arrests']) AS measure)
)
SELECT level, area, year::INT AS year, measure, coalesce(sum(stored), 0)::BIGINT AS stored_count, coalesce(sum(mended), 0)::BIGINT AS mended_count,
  coalesce(sum(mended) - sum(stored), 0)::BIGINT AS effect
FROM cell LEFT JOIN counted USING (level, area, year, measure) GROUP BY ALL
