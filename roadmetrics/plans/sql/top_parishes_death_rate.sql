-- Ten roster parishes with the most deaths per 100,000 licensed drivers in each report year.
WITH deaths AS (
  SELECT p.crash_year AS year, c.parish_code, c.parish AS parish_name, COUNT(*) AS deaths
  FROM fact_person p JOIN fact_crash c ON c.crash_pk = p.crash_sk
  JOIN ref_parish r ON r.parish_code = c.parish_code AND r.parish_description = c.parish
  WHERE p.crash_year BETWEEN 2019 AND 2023 AND p.injury_status_code = '100'
  GROUP BY ALL
), drv AS (
  SELECT d.year, d.parish_code, SUM(d.licensed_drivers) AS drivers
  FROM fact_parish_normalized_data d JOIN ref_parish r ON r.parish_code = d.parish_code
  WHERE d.year BETWEEN 2019 AND 2023 GROUP BY ALL HAVING SUM(d.licensed_drivers) > 0
), rated AS (
  SELECT deaths.year, deaths.parish_code, parish_name, deaths, drivers,
         CAST(deaths AS DOUBLE) / CAST(drivers AS DOUBLE) * 100000 AS rate
  FROM deaths JOIN drv USING (year, parish_code)
), ranked AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY year ORDER BY rate DESC, parish_name) AS INTEGER) AS rank FROM rated
)
SELECT year, rank, parish_code, parish_name, CAST(deaths AS BIGINT) AS deaths, CAST(drivers AS BIGINT) AS drivers, rate
FROM ranked WHERE rank <= 10
