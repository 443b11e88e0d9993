-- Per crash: person rows, killed, injured and distinct vehicles, 0 without persons.
SELECT c.crash_pk, c.crash_year,
       CAST(COUNT(p.crash_sk) AS BIGINT) AS persons,
       CAST(COUNT(*) FILTER (WHERE p.injury_status_code = '100') AS BIGINT) AS killed,
       CAST(COUNT(*) FILTER (WHERE p.injury_status_code IN ('101', '102', '103')) AS BIGINT) AS injured,
       CAST(COUNT(DISTINCT p.vehicle_sk) AS BIGINT) AS vehicles
FROM fact_crash c LEFT JOIN fact_person p ON p.crash_sk = c.crash_pk
GROUP BY c.crash_pk, c.crash_year
