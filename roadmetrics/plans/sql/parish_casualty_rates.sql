-- Casualties per 100,000 licensed drivers of the parish-year, half to even at 1 place.
WITH cas AS (
  SELECT p.crash_year AS year, c.parish_code, c.parish AS parish_name,
         CASE WHEN p.injury_status_code = '100' THEN 'Fatalities' ELSE 'Injuries' END AS injury_status,
         SUM(CASE WHEN p.injury_status_code IN ('100', '101', '102', '103') THEN 1 ELSE 0 END) AS persons
  FROM fact_person p JOIN fact_crash c ON c.crash_pk = p.crash_sk
  WHERE p.crash_year BETWEEN 2019 AND 2023
  GROUP BY ALL
), drv AS (
  SELECT d.year, d.parish_code, SUM(d.licensed_drivers) AS drivers
  FROM fact_parish_normalized_data d JOIN ref_parish r ON r.parish_code = d.parish_code
  WHERE d.year BETWEEN 2019 AND 2023 GROUP BY ALL
)
SELECT cas.year, cas.parish_code, cas.parish_name, cas.injury_status, CAST(cas.persons AS BIGINT) AS persons,
       CAST(drv.drivers AS BIGINT) AS drivers,
       CASE WHEN drv.drivers IS NULL OR drv.drivers = 0 THEN NULL
            ELSE round_even(CAST(cas.persons AS DOUBLE) / CAST(drv.drivers AS DOUBLE) * 100000 * 10, 0) / 10 END AS per_100k
FROM cas LEFT JOIN drv ON drv.year = cas.year AND drv.parish_code = cas.parish_code
