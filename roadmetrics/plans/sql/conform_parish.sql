-- The parish roster under its conformed names.
SELECT parish_code, parish_description AS parish_name
FROM ref_parish
