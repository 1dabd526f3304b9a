WITH expected(source_name, table_name, cols, min_rows) AS (
    VALUES ('hospital_activity', 'activity_raw', ['entity', 'iso_code', 'date', 'indicator', 'value'], 500),
           ('country_codes', 'country_codes', ['name', 'alpha_2', 'alpha_3', 'country_code', 'region', 'sub_region', 'intermediate_region'], 200),
           ('population', 'population_raw', ['country_name', 'country_code', 'year', 'value'], 15000),
           ('location_overrides', 'location_overrides', ['source_code', 'location_name', 'location_type', 'parent_iso_alpha_3', 'region', 'sub_region', 'has_population_data'], 0)
), present AS (
    SELECT table_name, list(column_name) AS cols FROM information_schema.columns GROUP BY table_name
), counts(table_name, row_count) AS (
    SELECT 'activity_raw', count(*) FROM activity_raw
    UNION ALL SELECT 'country_codes', count(*) FROM country_codes
    UNION ALL SELECT 'population_raw', count(*) FROM population_raw
    UNION ALL SELECT 'location_overrides', count(*) FROM location_overrides
)
SELECT e.source_name, e.table_name,
       list_filter(e.cols, lambda c: NOT list_contains(p.cols, c)) AS missing_columns,
       CAST(n.row_count AS BIGINT) AS row_count, CAST(e.min_rows AS BIGINT) AS min_rows,
       len(list_filter(e.cols, lambda c: NOT list_contains(p.cols, c))) = 0 AND (e.min_rows <= 0 OR n.row_count >= e.min_rows) AS passed
FROM expected AS e JOIN present AS p USING (table_name) JOIN counts AS n USING (table_name)
