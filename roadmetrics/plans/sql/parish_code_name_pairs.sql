-- Code and stored-name pairs on crashes against the roster name of the code.
SELECT c.parish_code, c.parish AS parish_name, COUNT(*) AS rows, r.parish_description AS roster_name,
       COALESCE(c.parish = r.parish_description, FALSE) AS is_roster_name
FROM fact_crash c LEFT JOIN ref_parish r ON r.parish_code = c.parish_code
GROUP BY c.parish_code, c.parish, r.parish_description
