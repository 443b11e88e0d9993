-- Killed and injured person rows per person year and crash parish.
SELECT p.crash_year AS year, c.parish_code, c.parish AS parish_name,
       CASE WHEN p.injury_status_code = '100' THEN 'Fatalities' ELSE 'Injuries' END AS injury_status,
       CAST(SUM(CASE WHEN p.injury_status_code IN ('100', '101', '102', '103') THEN 1 ELSE 0 END) AS BIGINT) AS persons
FROM fact_person p JOIN fact_crash c ON c.crash_pk = p.crash_sk
WHERE p.crash_year BETWEEN 2019 AND 2023
GROUP BY ALL
