-- Licensed-driver report section: three formatted rows per area, years as
-- columns, and the change from 2022 to 2023 (relative for counts after
-- truncating both values, in points for the share).
WITH parish AS (
  SELECT d.year, r.parish_description AS area,
         SUM(d.licensed_drivers) AS n_all, SUM(d.youth_licensed_drivers) AS n_young
  FROM fact_parish_normalized_data d
  JOIN ref_parish r ON r.parish_code = d.parish_code
  WHERE d.year BETWEEN 2019 AND 2023
  GROUP BY d.year, d.parish_code, r.parish_description
),
state AS (
  SELECT year, 'state' AS area, SUM(licensed_drivers) AS n_all, SUM(youth_licensed_drivers) AS n_young
  FROM fact_parish_normalized_data WHERE year BETWEEN 2019 AND 2023 GROUP BY year
),
vals AS (
  SELECT 'state' AS level, * FROM state
  UNION ALL
  SELECT 'parish' AS level, * FROM parish
),
shares AS (
  SELECT level, area, year, n_all, n_young,
         CASE WHEN n_all IS NULL OR n_all = 0 THEN NULL
              ELSE CAST(((20000 * n_young + n_all) // (2 * n_all)) / 100.0 AS DECIMAL(10,2)) END AS pct
  FROM vals
),
areas AS (SELECT DISTINCT level, area FROM vals),
metric_rows AS (
  SELECT * FROM (VALUES
    (1, 'LICENSED DRIVER POPULATION'),
    (2, 'LICENSED DRIVER POPULATION OF AGES 15-24'),
    (3, 'PERCENT OF 15-24 YEAR OLD DRIVERS')) t(row_no, label)
),
cells AS (
  SELECT a.level, a.area, m.row_no, m.label, y.year,
         CASE m.row_no WHEN 1 THEN CAST(s.n_all AS DOUBLE) WHEN 2 THEN CAST(s.n_young AS DOUBLE)
                       ELSE CAST(s.pct AS DOUBLE) END AS value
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
  SELECT level, area, row_no, label, v2022, v2023,
         list_transform([v2019, v2020, v2021, v2022, v2023], lambda v:
           CASE WHEN v IS NULL THEN 'NaN'
                WHEN row_no = 3 THEN printf('%.2f%%', v)
                ELSE format('{:,}', CAST(v AS BIGINT)) END) AS ys,
         CASE WHEN row_no = 3 THEN CAST(v2023 AS DECIMAL(12,2)) - CAST(v2022 AS DECIMAL(12,2))
              WHEN trunc(v2022) = 0 THEN NULL
              ELSE CAST(printf('%.2f', (trunc(v2023) - trunc(v2022)) / trunc(v2022) * 100) AS DOUBLE) END AS change
  FROM wide
)
SELECT level, area, CAST(row_no AS INTEGER) AS row_no, label,
       ys[1] AS y2019, ys[2] AS y2020, ys[3] AS y2021, ys[4] AS y2022, ys[5] AS y2023,
       COALESCE(CAST(CAST(change AS DOUBLE) AS VARCHAR) || '%', 'NaN') AS change
FROM formatted
