SELECT * FROM population_raw AS p
WHERE p.country_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM country_codes AS c WHERE c.alpha_3 = p.country_code)
