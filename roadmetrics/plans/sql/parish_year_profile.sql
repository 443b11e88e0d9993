-- One wide row per roster parish and report year: drivers, fatal crashes, deaths, cost and DWI arrests.
WITH y AS (SELECT CAST(range AS INTEGER) AS year FROM range(2019, 2024)),
drv AS (
  SELECT year, parish_code, SUM(licensed_drivers) AS drivers FROM fact_parish_normalized_data
  WHERE year BETWEEN 2019 AND 2023 GROUP BY ALL
), fatal AS (
  SELECT crash_year AS year, parish_code, parish, COUNT(*) AS n FROM fact_crash
  WHERE crash_year BETWEEN 2019 AND 2023 AND crash_severity_code = '100' GROUP BY ALL
), deaths AS (
  SELECT p.crash_year AS year, c.parish_code, c.parish, COUNT(*) AS n
  FROM fact_person p JOIN fact_crash c ON c.crash_pk = p.crash_sk
  WHERE p.crash_year BETWEEN 2019 AND 2023 AND p.injury_status_code = '100' GROUP BY ALL
), j AS (
  SELECT c.crash_year AS year, c.parish_code,
         SUM(CASE WHEN p.injury_status_code = '100' THEN 1 ELSE 0 END) AS killed,
         SUM(CASE WHEN p.injury_status_code IN ('101', '102', '103') THEN 1 ELSE 0 END) AS injured,
         SUM(CASE WHEN p.injury_status_code = '104' THEN 1 ELSE 0 END) AS uninjured,
         COUNT(DISTINCT p.vehicle_sk) AS vehicles
  FROM fact_person p JOIN fact_crash c ON c.crash_pk = p.crash_sk
  WHERE c.crash_year BETWEEN 2019 AND 2023 GROUP BY ALL
), cost AS (
  SELECT j.year, j.parish_code,
         CAST(round((CAST(j.killed AS DECIMAL(38,2)) * s.fatality_cost + CAST(j.injured AS DECIMAL(38,2)) * s.injury_cost
         + CAST(j.uninjured AS DECIMAL(38,2)) * s.no_injury_cost + CAST(j.vehicles AS DECIMAL(38,2)) * s.pdo_cost) * 100) AS HUGEINT) AS cents
  FROM j JOIN fact_state_stats s ON s.report_year = j.year
  JOIN drv ON drv.year = j.year AND drv.parish_code = j.parish_code
), dwi AS (
  SELECT arrest_year AS year, parish, COUNT(*) AS n FROM fact_dwi_arrest
  WHERE arrest_year BETWEEN 2019 AND 2023 AND dwi_code IN ('2', '3') GROUP BY ALL
)
SELECT y.year, r.parish_code, r.parish_description AS parish_name, CAST(drv.drivers AS BIGINT) AS drivers,
       CAST(COALESCE(fatal.n, 0) AS BIGINT) AS fatal_crashes, CAST(COALESCE(deaths.n, 0) AS BIGINT) AS deaths,
       CAST(((cost.cents + 500000) // 1000000) / 100.0 AS DECIMAL(18,2)) AS cost_millions,
       CAST(COALESCE(dwi.n, 0) AS BIGINT) AS dwi_arrests
FROM ref_parish r CROSS JOIN y
LEFT JOIN drv ON drv.year = y.year AND drv.parish_code = r.parish_code
LEFT JOIN fatal ON fatal.year = y.year AND fatal.parish_code = r.parish_code AND fatal.parish = r.parish_description
LEFT JOIN deaths ON deaths.year = y.year AND deaths.parish_code = r.parish_code AND deaths.parish = r.parish_description
LEFT JOIN cost ON cost.year = y.year AND cost.parish_code = r.parish_code
LEFT JOIN dwi ON dwi.year = y.year AND dwi.parish = r.parish_description
