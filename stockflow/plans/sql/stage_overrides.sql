SELECT line_no,
       nullif(regexp_replace(source_code, '^\s+|\s+$', '', 'g'), '') AS source_code,
       nullif(regexp_replace(location_name, '^\s+|\s+$', '', 'g'), '') AS location_name,
       nullif(regexp_replace(location_type, '^\s+|\s+$', '', 'g'), '') AS location_type,
       nullif(regexp_replace(parent_iso_alpha_3, '^\s+|\s+$', '', 'g'), '') AS parent_iso_alpha_3,
       nullif(regexp_replace(region, '^\s+|\s+$', '', 'g'), '') AS region,
       nullif(regexp_replace(sub_region, '^\s+|\s+$', '', 'g'), '') AS sub_region,
       coalesce(lower(regexp_replace(has_population_data, '^\s+|\s+$', '', 'g')) = 'true', false) AS has_population_data
FROM location_overrides
WHERE NOT coalesce(starts_with(regexp_replace(source_code, '^\s+|\s+$', '', 'g'), '#'), false)
