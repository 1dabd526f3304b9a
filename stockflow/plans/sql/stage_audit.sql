-- uses: activity_typed, stage_activity, stage_geography, _population_typed, stage_population, stage_overrides
WITH activity AS (
    SELECT count(*) AS rows_in,
           count(*) FILTER (WHERE source_location_code IS NULL OR event_date IS NULL
                                  OR source_indicator_label IS NULL OR metric_value IS NULL) AS nulls_dropped,
           (SELECT count(*) FROM stage_activity) AS rows_out,
           (SELECT count(*) FROM stage_activity WHERE is_statistical_outlier) AS outliers_flagged
    FROM activity_typed
), countries AS (
    SELECT count(*) AS rows_in,
           count(*) FILTER (WHERE nullif(regexp_replace(alpha_3, '^\s+|\s+$', '', 'g'), '') IS NULL) AS nulls_dropped,
           (SELECT count(*) FROM stage_geography) AS rows_out, 0 AS outliers_flagged
    FROM country_codes
), population AS (
    SELECT count(*) AS rows_in,
           count(*) FILTER (WHERE iso_alpha_3 IS NULL OR calendar_year IS NULL OR population IS NULL) AS nulls_dropped,
           (SELECT count(*) FROM stage_population) AS rows_out, 0 AS outliers_flagged
    FROM _population_typed
), overrides AS (
    SELECT count(*) AS rows_in, 0 AS nulls_dropped, count(*) AS rows_out, 0 AS outliers_flagged FROM stage_overrides
), sources AS (
    SELECT 'hospital_activity' AS source_name, * FROM activity
    UNION ALL SELECT 'country_codes', * FROM countries
    UNION ALL SELECT 'population', * FROM population
    UNION ALL SELECT 'location_overrides', * FROM overrides
)
SELECT source_name, CAST(rows_in AS BIGINT) AS rows_in, CAST(rows_out AS BIGINT) AS rows_out,
       CAST(nulls_dropped AS BIGINT) AS nulls_dropped,
       CAST(rows_in - nulls_dropped - rows_out AS BIGINT) AS duplicates_dropped,
       CAST(outliers_flagged AS BIGINT) AS outliers_flagged,
       CAST(rows_in - rows_out AS BIGINT) AS rows_rejected
FROM sources
