-- Confusion counts, precision and recall of the predicted alcohol flag per year and class.
WITH c AS (
  SELECT crash_year AS year, predicted_alcohol AS p, alcohol_confirmed AS a,
         CASE WHEN crash_severity_code = '100' THEN 'Fatal' WHEN crash_severity_code IN ('101', '102', '103') THEN 'Injury'
              WHEN crash_severity_code = '104' THEN 'PDO' ELSE 'Other' END AS crash_type
  FROM fact_crash WHERE predicted_alcohol IS NOT NULL AND alcohol_confirmed IS NOT NULL
), s AS (
  SELECT year, crash_type, COUNT(*) FILTER (WHERE p AND a) AS tp, COUNT(*) FILTER (WHERE p AND NOT a) AS fp,
         COUNT(*) FILTER (WHERE NOT p AND a) AS fn, COUNT(*) FILTER (WHERE NOT p AND NOT a) AS tn
  FROM c GROUP BY ALL
)
SELECT year, crash_type, tp AS true_pos, fp AS false_pos, fn AS false_neg, tn AS true_neg,
       CASE WHEN tp + fp = 0 THEN NULL ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN NULL ELSE tp / (tp + fn) END AS recall
FROM s
