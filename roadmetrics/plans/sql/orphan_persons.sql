-- Person rows whose crash key matches no crash, repeats included.
SELECT person_pk, crash_sk, crash_year FROM fact_person p
WHERE NOT EXISTS (SELECT 1 FROM fact_crash c WHERE c.crash_pk = p.crash_sk)
