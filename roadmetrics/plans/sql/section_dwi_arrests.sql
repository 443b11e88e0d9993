-- DWI arrest report section: young arrests, all arrests and the young share
-- per area (the state and each roster parish with driver rows), years as
-- columns; a year without arrests shows 0, 0 and 0.00%. The change compares
-- 2022 with 2023 (relative after truncating counts, in points for the share).
WITH arrests AS (
  SELECT arrest_year AS year, parish, age
  FROM fact_dwi_arrest WHERE arrest_year BETWEEN 2019 AND 2023 AND dwi_code IN ('2', '3')
),
counts AS (
  SELECT 'state' AS level, 'state' AS area, year,
         COUNT(*) FILTER (WHERE age BETWEEN 15 AND 24) AS n, COUNT(*) AS d
  FROM arrests GROUP BY year
  UNION ALL
  SELECT 'parish', parish, year, COUNT(*) FILTER (WHERE age BETWEEN 15 AND 24), COUNT(*)
  FROM arrests GROUP BY parish, year
),
shares AS (
  SELECT level, area, year, n, d, CAST(((20000 * n + d) // (2 * d)) / 100.0 AS DECIMAL(10,2)) AS pct
  FROM counts
),
areas AS (
  SELECT 'state' AS level, 'state' AS area
  UNION
  SELECT DISTINCT 'parish', r.parish_description
  FROM fact_parish_normalized_data d JOIN ref_parish r ON r.parish_code = d.parish_code
  WHERE d.year BETWEEN 2019 AND 2023
),
metric_rows AS (
  SELECT * FROM (VALUES
    (34, 'NUMBER OF DWI ARRESTS INVOLVING DRIVERS AGES 15-24'),
    (35, 'NUMBER OF DWI ARRESTS INVOLVING ALL DRIVERS'),
    (36, 'PERCENT OF DWI ARRESTS INVOLVING DRIVERS AGES 15-24')) t(row_no, label)
),
cells AS (
  SELECT a.level, a.area, m.row_no, m.label, y.year,
         COALESCE(CASE m.row_no WHEN 34 THEN CAST(s.n AS DOUBLE) WHEN 35 THEN CAST(s.d AS DOUBLE)
                                ELSE CAST(s.pct AS DOUBLE) END, 0) AS value
  FROM areas a
  CROSS JOIN metric_rows m
  CROSS JOIN (SELECT CAST(range AS INTEGER) AS year FROM range(2019, 2024)) y
  LEFT JOIN shares s ON s.level = a.level AND s.area = a.area AND s.year = y.year
),
wide AS (
  SELECT level, area, row_no, label,
         MAX(CASE WHEN year = 2019 THEN value END) AS v2019,
         MAX(CASE WHEN year = 2020 THEN value END) AS v2020,
         MAX(CASE WHEN year = 2021 THEN value END) AS v2021,
         MAX(CASE WHEN year = 2022 THEN value END) AS v2022,
         MAX(CASE WHEN year = 2023 THEN value END) AS v2023
  FROM cells GROUP BY level, area, row_no, label
),
formatted AS (
  SELECT level, area, row_no, label,
         list_transform([v2019, v2020, v2021, v2022, v2023], lambda v:
           CASE WHEN row_no = 36 THEN printf('%.2f%%', v) ELSE format('{:,}', CAST(v AS BIGINT)) END) AS ys,
         CASE WHEN row_no = 36 THEN CAST(v2023 AS DECIMAL(12,2)) - CAST(v2022 AS DECIMAL(12,2))
              WHEN trunc(v2022) = 0 THEN NULL
              ELSE CAST(printf('%.2f', (trunc(v2023) - trunc(v2022)) / trunc(v2022) * 100) AS DOUBLE) END AS change
  FROM wide
)
SELECT level, area, CAST(row_no AS INTEGER) AS row_no, label,
       ys[1] AS y2019, ys[2] AS y2020, ys[3] AS y2021, ys[4] AS y2022, ys[5] AS y2023,
       COALESCE(CAST(CAST(change AS DOUBLE) AS VARCHAR) || '%', 'NaN') AS change
FROM formatted
