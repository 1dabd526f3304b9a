SELECT table_name, CAST(ordinal_position AS INTEGER) AS ordinal, column_name AS source_name,
       regexp_replace(regexp_replace(lower(trim(strip_accents(column_name))), '[^0-9a-z]+', '_', 'g'),
                      '^_+|_+$', '', 'g') AS normalized_name
FROM information_schema.columns
WHERE table_name IN ('activity_raw', 'country_codes', 'population_raw', 'location_overrides', 'manifest_lines', 'quality_log')
