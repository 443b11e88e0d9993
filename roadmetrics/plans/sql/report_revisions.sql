-- Counts of records loaded before July 2024 beside all, record by record.
WITH record AS (
  SELECT crash_year AS year, parish, etl_load_ts < TIMESTAMPTZ '2024-07-01 00:00:00+00' AS early,
    CASE WHEN crash_severity_code = '100' THEN 'fatal_crashes' WHEN crash_severity_code IN ('101', '102', '103') THEN 'injury_crashes'
         WHEN crash_severity_code = '104' THEN 'pdo_crashes' END AS measure,
    crash_severity_code <> '104' OR coalesce(parish_code, -1) <> -1 AS printed
  FROM fact_crash
  UNION ALL
  SELECT p.crash_year, c.parish, greatest(p.etl_load_ts, c.etl_load_ts) < TIMESTAMPTZ '2024-07-01 00:00:00+00',
    CASE WHEN injury_status_code = '100' THEN 'deaths' WHEN injury_status_code IN ('101', '102', '103') THEN 'injuries' END, true
  FROM fact_person p JOIN fact_crash c ON c.crash_pk = p.crash_sk
  UNION ALL
  SELECT arrest_year, parish, etl_load_ts < TIMESTAMPTZ '2024-07-01 00:00:00+00', CASE WHEN dwi_code IN ('2', '3') THEN 'dwi_arrests' END, true
  FROM fact_dwi_arrest
), counted AS (
  SELECT 'state' AS level, 'state' AS area, year, measure, count(*) FILTER (early) AS early, count(*) AS n FROM record GROUP BY ALL
  UNION ALL SELECT 'parish', parish, year, measure, count(*) FILTER (early), count(*) FROM record WHERE printed GROUP BY ALL
), area AS (
  SELECT 'state' AS level, 'state' AS area UNION ALL SELECT DISTINCT 'parish', parish_description FROM ref_parish
), cell AS (
  SELECT level, area, year, measure FROM area, (SELECT unnest(range(2019, 2024)) AS year),
    (SELECT unnest(['fatal_crashes', 'injury_crashes', 'pdo_crashes', 'deaths', 'injuries', 'dwi_arrests']) AS measure)
)
SELECT level, area, year::INT AS year, measure, coalesce(early, 0) AS count_then, coalesce(n, 0) AS count_now, coalesce(n - early, 0) AS revision
FROM cell LEFT JOIN counted USING (level, area, year, measure)
