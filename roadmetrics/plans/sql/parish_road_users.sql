-- Pedestrian, motorcycle and bicycle death rows over distinct persons killed, per crash code then roster name.
WITH per_code AS (
  SELECT c.crash_year, c.parish_code,
         COUNT(*) FILTER (WHERE p.person_type_code = '200') AS ped,
         COUNT(*) FILTER (WHERE p.body_type_code IN ('300', '301')) AS moto,
         COUNT(*) FILTER (WHERE p.person_type_code = '100') AS bike,
         COUNT(DISTINCT p.person_pk) AS fat
  FROM fact_person p JOIN fact_crash c ON c.crash_pk = p.crash_sk
  WHERE c.crash_year BETWEEN 2019 AND 2023 AND p.injury_status_code = '100'
  GROUP BY ALL
), s AS (
  SELECT pc.crash_year AS year, r.parish_description AS parish_name,
         SUM(ped) AS ped, SUM(moto) AS moto, SUM(bike) AS bike, SUM(fat) AS fat
  FROM per_code pc LEFT JOIN ref_parish r ON r.parish_code = pc.parish_code GROUP BY ALL
)
SELECT year, parish_name, CAST(ped AS BIGINT) AS pedestrian_deaths, CAST(moto AS BIGINT) AS motorcycle_deaths,
       CAST(bike AS BIGINT) AS bicycle_deaths, CAST(fat AS BIGINT) AS fatalities,
       CAST(((20000 * ped + fat) // (2 * fat)) / 100.0 AS DECIMAL(10,2)) AS pedestrian_pct,
       CAST(((20000 * moto + fat) // (2 * fat)) / 100.0 AS DECIMAL(10,2)) AS motorcycle_pct,
       CAST(((20000 * bike + fat) // (2 * fat)) / 100.0 AS DECIMAL(10,2)) AS bicycle_pct
FROM s
