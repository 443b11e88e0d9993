-- Train crashes (a person of body type 600) and casualties of train-flagged crashes per parish as stored.
WITH s AS (
  SELECT c.crash_year AS year, c.parish_code, c.parish AS parish_name,
         COUNT(DISTINCT c.crash_pk) AS crashes,
         COUNT(DISTINCT CASE WHEN p.body_type_code = '600' THEN c.crash_pk END) AS train_crashes,
         COUNT(*) FILTER (WHERE p.injury_status_code = '100' AND c.rail_road_train_involved) AS train_deaths,
         COUNT(*) FILTER (WHERE p.injury_status_code = '100') AS deaths,
         COUNT(*) FILTER (WHERE p.injury_status_code IN ('101', '102', '103') AND c.rail_road_train_involved) AS train_injuries,
         COUNT(*) FILTER (WHERE p.injury_status_code IN ('101', '102', '103')) AS injuries
  FROM fact_crash c JOIN fact_person p ON p.crash_sk = c.crash_pk
  WHERE c.crash_year BETWEEN 2019 AND 2023
  GROUP BY ALL
)
SELECT year, parish_code, parish_name, CAST(crashes AS BIGINT) AS crashes, CAST(train_crashes AS BIGINT) AS train_crashes,
       CAST(((20000 * train_crashes + crashes) // (2 * crashes)) / 100.0 AS DECIMAL(10,2)) AS train_crash_pct,
       CAST(train_deaths AS BIGINT) AS train_deaths,
       CASE WHEN deaths = 0 THEN CAST(0 AS DECIMAL(10,2))
            ELSE CAST(((20000 * train_deaths + deaths) // (2 * deaths)) / 100.0 AS DECIMAL(10,2)) END AS train_death_pct,
       CAST(train_injuries AS BIGINT) AS train_injuries,
       CASE WHEN injuries = 0 THEN NULL
            ELSE CAST(((20000 * train_injuries + injuries) // (2 * injuries)) / 100.0 AS DECIMAL(10,2)) END AS train_injury_pct
FROM s
