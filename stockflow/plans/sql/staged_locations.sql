-- uses: stage_geography, stage_overrides
SELECT alpha_3 AS source_location_code, country_name AS location_name, alpha_2 AS iso_alpha_2,
       alpha_3 AS iso_alpha_3, 'Country' AS location_type, alpha_3 AS parent_iso_alpha_3,
       region, sub_region, intermediate_region, true AS has_population_data,
       'ISO 3166-1' AS classification_source
FROM stage_geography
UNION ALL
SELECT source_code, location_name, NULL, NULL, location_type, parent_iso_alpha_3, region, sub_region,
       NULL, has_population_data, 'config/location_overrides.csv'
FROM stage_overrides
