-- Distinct person rows over all columns; a person listed with two vehicles keeps both rows.
SELECT DISTINCT person_pk, crash_sk, vehicle_sk, crash_year, parish_code, injury_status_code,
       person_type_code, body_type_code, non_restraint_person, etl_load_ts
FROM fact_person
