WITH counts(table_name, row_count) AS (
    SELECT 'activity_raw', count(*) FROM activity_raw
    UNION ALL SELECT 'country_codes', count(*) FROM country_codes
    UNION ALL SELECT 'population_raw', count(*) FROM population_raw
    UNION ALL SELECT 'location_overrides', count(*) FROM location_overrides
    UNION ALL SELECT 'manifest_lines', count(*) FROM manifest_lines
    UNION ALL SELECT 'quality_log', count(*) FROM quality_log
)
SELECT c.table_name, CAST(c.ordinal_position AS INTEGER) AS ordinal, c.column_name,
       CASE c.data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
                        WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date'
                        ELSE lower(c.data_type) END AS data_type,
       CAST(n.row_count AS BIGINT) AS row_count
FROM information_schema.columns AS c JOIN counts AS n USING (table_name)
