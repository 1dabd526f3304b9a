SELECT
    row_id,
    landing_file,
    line_no,
    nullif(regexp_replace(entity, '^\s+|\s+$', '', 'g'), '') AS location_name,
    nullif(regexp_replace(iso_code, '^\s+|\s+$', '', 'g'), '') AS source_location_code,
    CASE WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(regexp_replace(date, '^\s+|\s+$', '', 'g') AS DATE) END AS event_date,
    nullif(regexp_replace(indicator, '^\s+|\s+$', '', 'g'), '') AS source_indicator_label,
    CASE WHEN regexp_full_match(regexp_replace(value, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST(regexp_replace(value, '^\s+|\s+$', '', 'g') AS DOUBLE))
         THEN TRY_CAST(regexp_replace(value, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS metric_value
FROM activity_raw
