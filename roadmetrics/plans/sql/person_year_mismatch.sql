-- Persons whose own year differs from their crash's year.
SELECT c.crash_year, p.crash_year AS person_year, COUNT(*) AS persons
FROM fact_person p JOIN fact_crash c ON c.crash_pk = p.crash_sk
WHERE c.crash_year <> p.crash_year GROUP BY 1, 2
