-- Statewide casualties per 100,000 licensed drivers, half to even at 1 place.
WITH cas AS (
  SELECT p.crash_year AS year,
         CASE WHEN p.injury_status_code = '100' THEN 'Fatalities' ELSE 'Injuries' END AS injury_status,
         SUM(CASE WHEN p.injury_status_code IN ('100', '101', '102', '103') THEN 1 ELSE 0 END) AS persons
  FROM fact_person p WHERE p.crash_year BETWEEN 2019 AND 2023
    AND p.crash_sk IN (SELECT crash_pk FROM fact_crash)
  GROUP BY ALL
), drv AS (
  SELECT year, SUM(licensed_drivers) AS drivers FROM fact_parish_normalized_data
  WHERE year BETWEEN 2019 AND 2023 GROUP BY year
)
SELECT cas.year, cas.injury_status, CAST(cas.persons AS BIGINT) AS persons, CAST(drv.drivers AS BIGINT) AS drivers,
       CASE WHEN drv.drivers IS NULL OR drv.drivers = 0 THEN NULL
            ELSE round_even(CAST(cas.persons AS DOUBLE) / CAST(drv.drivers AS DOUBLE) * 100000 * 10, 0) / 10 END AS per_100k
FROM cas LEFT JOIN drv USING (year)
