SELECT alpha_3 AS value, count(*) AS occurrences FROM country_codes GROUP BY alpha_3 HAVING count(*) > 1
