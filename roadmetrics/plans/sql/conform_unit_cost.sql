-- Yearly unit costs under their conformed names.
SELECT report_year AS year, fatality_cost, injury_cost, no_injury_cost, pdo_cost AS vehicle_cost
FROM fact_state_stats
