-- Distinct drivers killed and unrestrained per crash parish code, summed per roster name.
WITH k AS (
  SELECT c.crash_year, c.parish_code, p.person_pk, p.non_restraint_person
  FROM fact_person p JOIN fact_crash c ON c.crash_pk = p.crash_sk
  WHERE c.crash_year BETWEEN 2019 AND 2023 AND p.person_type_code = '001' AND p.injury_status_code = '100'
), per_code AS (
  SELECT crash_year, parish_code, COUNT(DISTINCT person_pk) AS killed,
         COUNT(DISTINCT CASE WHEN non_restraint_person THEN person_pk END) AS unbelted
  FROM k GROUP BY crash_year, parish_code
), s AS (
  SELECT pc.crash_year AS year, r.parish_description AS parish_name,
         SUM(pc.killed) AS d, SUM(pc.unbelted) AS n
  FROM per_code pc LEFT JOIN ref_parish r ON r.parish_code = pc.parish_code
  GROUP BY ALL
)
SELECT year, parish_name, CAST(d AS BIGINT) AS drivers_killed, CAST(n AS BIGINT) AS unrestrained_killed,
       CASE WHEN d = 0 THEN NULL ELSE CAST(((20000 * n + d) // (2 * d)) / 100.0 AS DECIMAL(10,2)) END AS unrestrained_pct
FROM s
