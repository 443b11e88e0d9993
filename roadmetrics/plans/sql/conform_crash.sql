-- The crash table under its conformed names, values unchanged.
SELECT crash_pk AS crash_id, crash_year, parish_code, parish AS parish_name,
       crash_severity_code AS severity_code, crash_severity_cmv_code AS cmv_severity_code,
       young_driver, predicted_alcohol, rail_road_train_involved AS train_involved, crash_count
FROM fact_crash
