WITH j AS (
    SELECT c.crash_year AS year, c.parish_code AS code, coalesce(c.predicted_alcohol, false) AS alcohol,
           p.injury_status_code AS injury, p.vehicle_sk
    FROM fact_person p JOIN fact_crash c ON p.crash_sk = c.crash_pk
    WHERE c.crash_year BETWEEN 2019 AND 2023
),
areas AS (
    SELECT 'state' AS level, NULL::INTEGER AS parish_code, NULL::VARCHAR AS parish_name, j.* FROM j
    UNION ALL
    SELECT 'parish', r.parish_code, r.parish_description, j.* FROM j JOIN ref_parish r ON r.parish_code = j.code
),
costs AS (
    SELECT a.level, a.parish_code, a.parish_name, a.year,
           sum(CASE WHEN injury = '100' THEN s.fatality_cost WHEN injury IN ('101', '102', '103') THEN s.injury_cost
                    WHEN injury = '104' THEN s.no_injury_cost ELSE 0 END)
               + count(DISTINCT vehicle_sk) * any_value(s.pdo_cost) AS total_cost,
           coalesce(sum(CASE WHEN injury = '100' THEN s.fatality_cost WHEN injury IN ('101', '102', '103') THEN s.injury_cost
                    WHEN injury = '104' THEN s.no_injury_cost ELSE 0 END) FILTER (WHERE alcohol), 0)
               + count(DISTINCT vehicle_sk) FILTER (WHERE alcohol) * any_value(s.pdo_cost) AS alcohol_cost
    FROM areas a JOIN fact_state_stats s ON s.report_year = a.year
    GROUP BY ALL
)
SELECT level, parish_code, parish_name, year, total_cost, alcohol_cost,
       CASE WHEN total_cost <> 0 THEN CAST(round(10000 * alcohol_cost::DOUBLE / total_cost::DOUBLE) / 100 AS DECIMAL(10, 2)) END
           AS alcohol_pct
FROM costs
