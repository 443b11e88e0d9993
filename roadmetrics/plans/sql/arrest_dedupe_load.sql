-- One row per arrest key; repeated keys are exact copies.
SELECT DISTINCT arrest_pk, arrest_year, parish, age, dwi_code, refused_test, etl_load_ts
FROM fact_dwi_arrest
