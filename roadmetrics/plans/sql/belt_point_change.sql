-- Unbelted share of drivers killed in the last two report years per area, and its change in points.
WITH k AS (
  SELECT c.crash_year AS year, c.parish_code, p.person_pk, p.non_restraint_person AS nr
  FROM fact_person p JOIN fact_crash c ON c.crash_pk = p.crash_sk
  WHERE c.crash_year BETWEEN 2022 AND 2023 AND p.person_type_code = '001' AND p.injury_status_code = '100'
), per_code AS (
  SELECT year, parish_code, COUNT(DISTINCT person_pk) AS d, COUNT(DISTINCT CASE WHEN nr THEN person_pk END) AS n
  FROM k GROUP BY ALL
), parish AS (
  SELECT 'parish' AS level, r.parish_description AS area, pc.year, SUM(pc.d) AS d, SUM(pc.n) AS n
  FROM per_code pc JOIN ref_parish r ON r.parish_code = pc.parish_code GROUP BY ALL
), state AS (
  SELECT 'state' AS level, 'state' AS area, year, COUNT(DISTINCT person_pk) AS d,
         COUNT(DISTINCT CASE WHEN nr THEN person_pk END) AS n FROM k GROUP BY year
), v AS (
  SELECT level, area, year, CAST(((20000 * n + d) // (2 * d)) / 100.0 AS DECIMAL(10,2)) AS pct
  FROM (SELECT * FROM parish UNION ALL SELECT * FROM state) WHERE d > 0
), areas AS (
  SELECT 'state' AS level, 'state' AS area
  UNION ALL SELECT DISTINCT 'parish', r.parish_description FROM ref_parish r
  WHERE EXISTS (SELECT 1 FROM fact_parish_normalized_data d WHERE d.parish_code = r.parish_code AND d.year BETWEEN 2019 AND 2023)
)
SELECT a.level, a.area, COALESCE(o.pct, 0.00)::DECIMAL(10,2) AS old_pct, COALESCE(n.pct, 0.00)::DECIMAL(10,2) AS new_pct,
       (COALESCE(n.pct, 0.00) - COALESCE(o.pct, 0.00))::DECIMAL(10,2) AS change
FROM areas a
LEFT JOIN v o ON o.level = a.level AND o.area = a.area AND o.year = 2022
LEFT JOIN v n ON n.level = a.level AND n.area = a.area AND n.year = 2023
