-- Crashes loaded more than 180 days after midnight UTC of the crash date.
SELECT crash_pk, crash_year, crash_date, etl_load_ts,
       CAST(date_diff('day', crash_date, CAST(timezone('UTC', etl_load_ts) AS DATE)) AS INTEGER) AS lag_days
FROM fact_crash
WHERE etl_load_ts > CAST(crash_date AS TIMESTAMP) AT TIME ZONE 'UTC' + INTERVAL 180 DAY
