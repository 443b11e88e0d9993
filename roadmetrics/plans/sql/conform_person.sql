-- The person table under its conformed names, every row kept, values unchanged.
SELECT person_pk AS person_id, crash_sk AS crash_id, crash_year AS person_year, vehicle_sk AS vehicle_id,
       injury_status_code AS injury_code, person_type_code, body_type_code,
       non_restraint_person AS unrestrained
FROM fact_person
