WITH areas AS (
    SELECT 'state' AS level, 'state' AS area
    UNION ALL
    SELECT DISTINCT 'parish', parish_description FROM ref_parish
),
people AS (
    SELECT p.crash_year AS year, c.parish, CASE WHEN p.injury_status_code = '100' THEN 'Fatalities' ELSE 'Injuries' END AS status
    FROM fact_person p JOIN fact_crash c ON p.crash_sk = c.crash_pk
    WHERE p.injury_status_code IN ('100', '101', '102', '103')
),
homes AS (
    SELECT h.year, r.parish_description AS parish, h.residents
    FROM fact_resident_population h LEFT JOIN ref_parish r USING (parish_code)
),
counted AS (
    SELECT level, area, year, injury_status,
           (SELECT count(*) FROM people p
            WHERE p.year = y.year AND status = injury_status AND (level = 'state' OR p.parish = area)) AS persons,
           (SELECT sum(residents) FROM homes h WHERE h.year = y.year AND (level = 'state' OR h.parish = area)) AS residents
    FROM areas, (SELECT CAST(unnest(range(2019, 2024)) AS INTEGER) AS year) y,
         (SELECT unnest(['Fatalities', 'Injuries']) AS injury_status) s
)
SELECT level, area, year, injury_status, persons, CAST(residents AS BIGINT) AS residents,
       CASE WHEN residents > 0 THEN round_even(persons::DOUBLE / residents::DOUBLE * 100000, 1) END AS per_100k
FROM counted
