-- Crashes no person row references.
SELECT crash_pk, crash_year, crash_severity_code FROM fact_crash c
WHERE NOT EXISTS (SELECT 1 FROM fact_person p WHERE p.crash_sk = c.crash_pk)
