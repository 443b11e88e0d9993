-- Statewide crash cost per crash year with statewide distinct vehicles.
WITH j AS (
  SELECT c.crash_year AS year,
         SUM(CASE WHEN p.injury_status_code = '100' THEN 1 ELSE 0 END) AS killed,
         SUM(CASE WHEN p.injury_status_code IN ('101', '102', '103') THEN 1 ELSE 0 END) AS injured,
         SUM(CASE WHEN p.injury_status_code = '104' THEN 1 ELSE 0 END) AS uninjured,
         COUNT(DISTINCT p.vehicle_sk) AS vehicles
  FROM fact_person p JOIN fact_crash c ON c.crash_pk = p.crash_sk
  WHERE c.crash_year BETWEEN 2019 AND 2023 GROUP BY 1
), drv AS (
  SELECT year, SUM(licensed_drivers) AS drivers FROM fact_parish_normalized_data
  WHERE year BETWEEN 2019 AND 2023 GROUP BY year
), c AS (
  SELECT j.year, drv.drivers,
         CAST(round((CAST(j.killed AS DECIMAL(38,2)) * s.fatality_cost + CAST(j.injured AS DECIMAL(38,2)) * s.injury_cost
         + CAST(j.uninjured AS DECIMAL(38,2)) * s.no_injury_cost + CAST(j.vehicles AS DECIMAL(38,2)) * s.pdo_cost) * 100) AS HUGEINT) AS cents
  FROM j JOIN fact_state_stats s ON s.report_year = j.year JOIN drv ON drv.year = j.year
)
SELECT year, CAST(((cents + 500000) // 1000000) / 100.0 AS DECIMAL(18,2)) AS cost_millions,
       CASE WHEN drivers = 0 THEN NULL
            ELSE CAST((cents + 50 * drivers) // (100 * drivers) AS DECIMAL(18,0)) END AS cost_per_driver
FROM c
