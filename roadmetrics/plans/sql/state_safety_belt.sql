-- Distinct drivers killed and unrestrained statewide per crash year.
WITH s AS (
  SELECT c.crash_year AS year, COUNT(DISTINCT p.person_pk) AS d,
         COUNT(DISTINCT CASE WHEN p.non_restraint_person THEN p.person_pk END) AS n
  FROM fact_person p JOIN fact_crash c ON c.crash_pk = p.crash_sk
  WHERE c.crash_year BETWEEN 2019 AND 2023 AND p.person_type_code = '001' AND p.injury_status_code = '100'
  GROUP BY 1
)
SELECT year, CAST(d AS BIGINT) AS drivers_killed, CAST(n AS BIGINT) AS unrestrained_killed,
       CASE WHEN d = 0 THEN NULL ELSE CAST(((20000 * n + d) // (2 * d)) / 100.0 AS DECIMAL(10,2)) END AS unrestrained_pct
FROM s
