-- Crash cost in millions in the last two report years per area, and its change after truncating to whole millions.
WITH j AS (
  SELECT c.crash_year AS year, c.parish_code,
         SUM(CASE WHEN p.injury_status_code = '100' THEN 1 ELSE 0 END) AS killed,
         SUM(CASE WHEN p.injury_status_code IN ('101', '102', '103') THEN 1 ELSE 0 END) AS injured,
         SUM(CASE WHEN p.injury_status_code = '104' THEN 1 ELSE 0 END) AS uninjured,
         COUNT(DISTINCT p.vehicle_sk) AS vehicles
  FROM fact_person p JOIN fact_crash c ON c.crash_pk = p.crash_sk
  WHERE c.crash_year BETWEEN 2022 AND 2023 GROUP BY ALL
), js AS (
  SELECT c.crash_year AS year,
         SUM(CASE WHEN p.injury_status_code = '100' THEN 1 ELSE 0 END) AS killed,
         SUM(CASE WHEN p.injury_status_code IN ('101', '102', '103') THEN 1 ELSE 0 END) AS injured,
         SUM(CASE WHEN p.injury_status_code = '104' THEN 1 ELSE 0 END) AS uninjured,
         COUNT(DISTINCT p.vehicle_sk) AS vehicles
  FROM fact_person p JOIN fact_crash c ON c.crash_pk = p.crash_sk
  WHERE c.crash_year BETWEEN 2022 AND 2023 GROUP BY ALL
), drv AS (
  SELECT d.year, d.parish_code, r.parish_description AS area FROM fact_parish_normalized_data d
  JOIN ref_parish r ON r.parish_code = d.parish_code WHERE d.year BETWEEN 2022 AND 2023 GROUP BY ALL
), drv_state AS (
  SELECT DISTINCT year FROM fact_parish_normalized_data WHERE year BETWEEN 2022 AND 2023
), v AS (
  SELECT 'parish' AS level, drv.area, j.year,
         CAST(round((CAST(j.killed AS DECIMAL(38,2)) * s.fatality_cost + CAST(j.injured AS DECIMAL(38,2)) * s.injury_cost
         + CAST(j.uninjured AS DECIMAL(38,2)) * s.no_injury_cost + CAST(j.vehicles AS DECIMAL(38,2)) * s.pdo_cost) * 100) AS HUGEINT) AS cents
  FROM j JOIN fact_state_stats s ON s.report_year = j.year JOIN drv ON drv.year = j.year AND drv.parish_code = j.parish_code
  UNION ALL
  SELECT 'state', 'state', js.year,
         CAST(round((CAST(js.killed AS DECIMAL(38,2)) * s.fatality_cost + CAST(js.injured AS DECIMAL(38,2)) * s.injury_cost
         + CAST(js.uninjured AS DECIMAL(38,2)) * s.no_injury_cost + CAST(js.vehicles AS DECIMAL(38,2)) * s.pdo_cost) * 100) AS HUGEINT)
  FROM js JOIN fact_state_stats s ON s.report_year = js.year JOIN drv_state USING (year)
), m AS (
  SELECT level, area, year, CAST(((cents + 500000) // 1000000) / 100.0 AS DECIMAL(18,2)) AS millions FROM v
), areas AS (
  SELECT 'state' AS level, 'state' AS area
  UNION ALL SELECT DISTINCT 'parish', r.parish_description FROM ref_parish r
  WHERE EXISTS (SELECT 1 FROM fact_parish_normalized_data d WHERE d.parish_code = r.parish_code AND d.year BETWEEN 2019 AND 2023)
), t AS (
  SELECT a.level, a.area, COALESCE(o.millions, 0)::DECIMAL(18,2) AS old_value, COALESCE(n.millions, 0)::DECIMAL(18,2) AS new_value
  FROM areas a
  LEFT JOIN m o ON o.level = a.level AND o.area = a.area AND o.year = 2022
  LEFT JOIN m n ON n.level = a.level AND n.area = a.area AND n.year = 2023
)
SELECT level, area, old_value, new_value,
       CASE WHEN trunc(old_value) = 0 THEN NULL
            ELSE CAST(printf('%.2f', (trunc(new_value) - trunc(old_value)) / trunc(old_value) * 100) AS DOUBLE) END AS change
FROM t
