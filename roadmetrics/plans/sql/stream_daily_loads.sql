-- End state of the daily load counts: crashes per UTC load day and class,
-- 'Other' for any other severity value.
SELECT CAST(timezone('UTC', etl_load_ts) AS DATE) AS load_date,
       CASE WHEN crash_severity_code = '100' THEN 'Fatal'
            WHEN crash_severity_code IN ('101', '102', '103') THEN 'Injury'
            WHEN crash_severity_code = '104' THEN 'PDO'
            ELSE 'Other' END AS crash_type,
       COUNT(*) AS crashes
FROM fact_crash
GROUP BY ALL
