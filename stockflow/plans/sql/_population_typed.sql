WITH parsed AS (
    SELECT line_no,
           nullif(regexp_replace(country_name, '^\s+|\s+$', '', 'g'), '') AS location_name,
           nullif(regexp_replace(country_code, '^\s+|\s+$', '', 'g'), '') AS iso_alpha_3,
           CASE WHEN regexp_full_match(regexp_replace(year, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(regexp_replace(year, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS y,
           CASE WHEN regexp_full_match(regexp_replace(value, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(regexp_replace(value, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS v
    FROM population_raw
)
, typed AS (
    SELECT line_no, location_name, iso_alpha_3,
           CASE WHEN y = floor(y) THEN TRY_CAST(y AS INTEGER) END AS calendar_year,
           CASE WHEN isfinite(v) THEN TRY_CAST(round_even(v, 0) AS BIGINT) END AS population
    FROM parsed
)
SELECT * FROM typed
