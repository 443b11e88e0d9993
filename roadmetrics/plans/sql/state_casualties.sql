-- Killed and injured person rows statewide per person year; orphans excluded.
SELECT p.crash_year AS year,
       CASE WHEN p.injury_status_code = '100' THEN 'Fatalities' ELSE 'Injuries' END AS injury_status,
       CAST(SUM(CASE WHEN p.injury_status_code IN ('100', '101', '102', '103') THEN 1 ELSE 0 END) AS BIGINT) AS persons
FROM fact_person p WHERE p.crash_year BETWEEN 2019 AND 2023
  AND EXISTS (SELECT 1 FROM fact_crash c WHERE c.crash_pk = p.crash_sk)
GROUP BY ALL
