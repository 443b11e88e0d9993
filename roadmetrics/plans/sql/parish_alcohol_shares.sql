-- Alcohol share of fatal and injury crashes per parish as stored and year, doubles half to even.
WITH c AS (
  SELECT crash_year AS year, parish_code, parish AS parish_name,
         CASE WHEN crash_severity_code = '100' THEN 'Fatal'
              WHEN crash_severity_code IN ('101', '102', '103') THEN 'Injury' END AS crash_type,
         COALESCE(predicted_alcohol, FALSE) AS alc, COALESCE(young_driver, FALSE) AS young
  FROM fact_crash WHERE crash_year BETWEEN 2019 AND 2023
), s AS (
  SELECT year, parish_code, parish_name, crash_type, COUNT(*) AS crashes,
         COUNT(*) FILTER (WHERE alc) AS alcohol_crashes,
         COUNT(*) FILTER (WHERE young) AS young_crashes,
         COUNT(*) FILTER (WHERE alc AND young) AS young_alcohol_crashes
  FROM c WHERE crash_type IS NOT NULL GROUP BY ALL
)
SELECT year, parish_code, parish_name, crash_type, CAST(crashes AS BIGINT) AS crashes,
       CAST(alcohol_crashes AS BIGINT) AS alcohol_crashes, CAST(young_crashes AS BIGINT) AS young_crashes,
       CAST(young_alcohol_crashes AS BIGINT) AS young_alcohol_crashes,
       round_even(CAST(alcohol_crashes AS DOUBLE) / crashes * 100 * 100, 0) / 100 AS alcohol_pct,
       CASE WHEN young_crashes = 0 THEN NULL
            ELSE round_even(CAST(young_alcohol_crashes AS DOUBLE) / young_crashes * 100 * 100, 0) / 100 END AS young_alcohol_pct
FROM s WHERE alcohol_crashes > 0
