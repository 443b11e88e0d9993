-- Page 58 for the state, then parishes by name in code-point order.
WITH p AS (
  SELECT DISTINCT r.parish_description AS area FROM ref_parish r
  WHERE EXISTS (SELECT 1 FROM fact_parish_normalized_data d WHERE d.parish_code = r.parish_code AND d.year BETWEEN 2019 AND 2023)
)
SELECT 'state' AS level, 'state' AS area, 58 AS page_no
UNION ALL
SELECT 'parish', area, CAST(58 + ROW_NUMBER() OVER (ORDER BY area) AS INTEGER) FROM p
