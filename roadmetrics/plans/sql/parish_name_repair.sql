WITH roster AS (
    SELECT parish_code, parish_description, lower(regexp_replace(parish_description, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS plain
    FROM ref_parish
),
records AS (
    SELECT 'crash' AS source, crash_pk AS record_key, parish_code AS typed_code, parish FROM fact_crash
    UNION ALL
    SELECT DISTINCT 'arrest', arrest_pk, NULL, parish FROM fact_dwi_arrest
),
matched AS (
    SELECT source, record_key, c.parish_code AS by_code,
           (SELECT CASE WHEN count(*) = 1 THEN min(n.parish_code) END FROM roster n
            WHERE n.plain = lower(regexp_replace(r.parish, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'))) AS by_name
    FROM records r LEFT JOIN roster c ON c.parish_code = r.typed_code
)
SELECT source, record_key, coalesce(by_code, by_name) AS parish_code, parish_description AS parish_name,
       CASE WHEN by_code IS NOT NULL THEN 'code' WHEN by_name IS NOT NULL THEN 'name' ELSE 'none' END AS matched_by
FROM matched LEFT JOIN roster ON roster.parish_code = coalesce(by_code, by_name)
