-- Licensed and young drivers statewide per year, every office row counted.
WITH s AS (
  SELECT year, SUM(licensed_drivers) AS n_all, SUM(youth_licensed_drivers) AS n_young
  FROM fact_parish_normalized_data WHERE year BETWEEN 2019 AND 2023 GROUP BY year
)
SELECT year, CAST(n_all AS BIGINT) AS drivers, CAST(n_young AS BIGINT) AS young_drivers,
       CASE WHEN n_all IS NULL OR n_all = 0 THEN NULL
            ELSE CAST(((20000 * n_young + n_all) // (2 * n_all)) / 100.0 AS DECIMAL(10,2)) END AS young_pct
FROM s
