-- uses: stage_population
SELECT iso_alpha_3, location_name, calendar_year, population
FROM stage_population
WHERE NOT is_aggregate AND population > 0
