-- Roster parish-years of the report window with no driver rows or zero drivers.
WITH y AS (SELECT CAST(range AS INTEGER) AS year FROM range(2019, 2024)),
s AS (SELECT parish_code, year, SUM(licensed_drivers) AS d FROM fact_parish_normalized_data
      WHERE year BETWEEN 2019 AND 2023 GROUP BY ALL)
SELECT r.parish_code, r.parish_description AS parish_name, y.year,
       CASE WHEN s.parish_code IS NULL THEN 'missing' ELSE 'zero' END AS issue
FROM ref_parish r CROSS JOIN y LEFT JOIN s ON s.parish_code = r.parish_code AND s.year = y.year
WHERE s.parish_code IS NULL OR s.d = 0
