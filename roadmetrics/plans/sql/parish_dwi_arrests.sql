-- DWI arrests (codes exactly '2' or '3') per parish text and year, young share half up.
WITH s AS (
  SELECT arrest_year AS year, parish AS parish_name,
         COUNT(*) FILTER (WHERE age BETWEEN 15 AND 24) AS n, COUNT(*) AS d
  FROM fact_dwi_arrest WHERE arrest_year BETWEEN 2019 AND 2023 AND dwi_code IN ('2', '3')
  GROUP BY ALL
)
SELECT year, parish_name, CAST(n AS BIGINT) AS young_arrests, CAST(d AS BIGINT) AS arrests,
       CAST(((20000 * n + d) // (2 * d)) / 100.0 AS DECIMAL(10,2)) AS young_pct
FROM s
