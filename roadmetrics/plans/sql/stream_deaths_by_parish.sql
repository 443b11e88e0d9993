-- End state of the running deaths: killed person rows matched to their crash,
-- by the crash's year and parish code (NULL code its own group).
SELECT c.crash_year AS year, c.parish_code, COUNT(*) AS deaths
FROM fact_person p JOIN fact_crash c ON p.crash_sk = c.crash_pk
WHERE p.injury_status_code = '100'
GROUP BY c.crash_year, c.parish_code
