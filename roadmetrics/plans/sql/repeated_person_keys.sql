-- Person keys on several rows: rows, distinct full rows and distinct vehicles.
WITH d AS (SELECT DISTINCT * FROM fact_person)
SELECT p.person_pk, p.rows, d2.distinct_rows, d2.vehicles
FROM (SELECT person_pk, COUNT(*) AS rows FROM fact_person GROUP BY 1 HAVING COUNT(*) > 1) p
JOIN (SELECT person_pk, COUNT(*) AS distinct_rows, COUNT(DISTINCT vehicle_sk) AS vehicles FROM d GROUP BY 1) d2
  USING (person_pk)
