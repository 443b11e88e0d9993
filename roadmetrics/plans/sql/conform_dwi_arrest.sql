-- Arrest rows under their conformed names, repeats kept, values unchanged.
SELECT arrest_year AS year, parish AS parish_name, age, dwi_code
FROM fact_dwi_arrest
