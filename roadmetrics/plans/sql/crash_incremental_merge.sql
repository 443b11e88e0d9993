-- After every load month is merged: per crash key, the row loaded last.
SELECT crash_pk, crash_year, crash_date, parish_code, parish, crash_severity_code, crash_severity_cmv_code,
       young_driver, predicted_alcohol, rail_road_train_involved, crash_count, alcohol_confirmed, etl_load_ts
FROM fact_crash
QUALIFY row_number() OVER (PARTITION BY crash_pk ORDER BY etl_load_ts DESC) = 1
