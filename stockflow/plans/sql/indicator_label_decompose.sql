-- uses: activity_dedupe_last
WITH labels AS (
    SELECT DISTINCT source_indicator_label, lower(source_indicator_label) AS low FROM activity_dedupe_last
), unitised AS (
    SELECT source_indicator_label,
           CASE WHEN contains(low, 'per million') THEN 'Per million' ELSE 'Count' END AS unit,
           regexp_replace(replace(low, 'per million', ''), '^\s+|\s+$', '', 'g') AS rest
    FROM labels
), parts AS (
    SELECT source_indicator_label, unit,
           CASE WHEN starts_with(rest, 'daily') THEN 'Daily' WHEN starts_with(rest, 'weekly') THEN 'Weekly' END AS reporting_frequency,
           CASE WHEN contains(rest, 'icu') THEN 'Intensive care' WHEN contains(rest, 'hospital') THEN 'All hospital' END AS care_setting,
           CASE WHEN contains(rest, 'occupancy') THEN 'Occupancy' WHEN contains(rest, 'admissions') THEN 'New admissions' END AS metric_type
    FROM unitised
), coded AS (
    SELECT *,
           regexp_replace(regexp_replace(lower(reporting_frequency || ' ' || care_setting || ' ' || metric_type),
                          '[^0-9a-z]+', '_', 'g'), '^_+|_+$', '', 'g') AS base_indicator_code
    FROM parts
)
SELECT source_indicator_label,
       base_indicator_code || CASE WHEN unit = 'Per million' THEN '_per_million' ELSE '' END AS indicator_code,
       base_indicator_code,
       reporting_frequency,
       care_setting,
       metric_type,
       unit,
       CASE metric_type WHEN 'Occupancy' THEN 'Stock (point-in-time)'
                        WHEN 'New admissions' THEN 'Flow (period total)' END AS measure_semantics
FROM coded
