-- Licensed and young drivers per roster parish and year, young share half up.
WITH s AS (
  SELECT d.year, d.parish_code, r.parish_description AS parish_name,
         SUM(d.licensed_drivers) AS n_all, SUM(d.youth_licensed_drivers) AS n_young
  FROM fact_parish_normalized_data d
  JOIN ref_parish r ON r.parish_code = d.parish_code
  WHERE d.year BETWEEN 2019 AND 2023
  GROUP BY d.year, d.parish_code, r.parish_description
)
SELECT year, parish_code, parish_name, CAST(n_all AS BIGINT) AS drivers, CAST(n_young AS BIGINT) AS young_drivers,
       CASE WHEN n_all IS NULL OR n_all = 0 THEN NULL
            ELSE CAST(((20000 * n_young + n_all) // (2 * n_all)) / 100.0 AS DECIMAL(10,2)) END AS young_pct
FROM s
