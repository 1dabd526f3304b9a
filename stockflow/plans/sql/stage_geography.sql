WITH cleaned AS (
    SELECT line_no,
           nullif(regexp_replace(name, '^\s+|\s+$', '', 'g'), '') AS country_name,
           nullif(regexp_replace(alpha_2, '^\s+|\s+$', '', 'g'), '') AS alpha_2,
           nullif(regexp_replace(alpha_3, '^\s+|\s+$', '', 'g'), '') AS alpha_3,
           coalesce(nullif(regexp_replace(region, '^\s+|\s+$', '', 'g'), ''), 'Unclassified') AS region,
           coalesce(nullif(regexp_replace(sub_region, '^\s+|\s+$', '', 'g'), ''), 'Unclassified') AS sub_region,
           nullif(regexp_replace(intermediate_region, '^\s+|\s+$', '', 'g'), '') AS intermediate_region
    FROM country_codes
)
SELECT alpha_3, country_name, alpha_2, region, sub_region, intermediate_region
FROM cleaned
WHERE alpha_3 IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY alpha_3 ORDER BY line_no) = 1
