-- Licensed-driver rows without the office, values unchanged.
SELECT year, parish_code, licensed_drivers, youth_licensed_drivers
FROM fact_parish_normalized_data
