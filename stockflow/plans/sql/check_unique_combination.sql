SELECT country_code, year, count(*) AS occurrences FROM population_raw GROUP BY country_code, year HAVING count(*) > 1
