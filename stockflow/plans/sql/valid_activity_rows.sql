-- uses: stage_activity
SELECT source_location_code, location_name, event_date, source_indicator_label, indicator_code,
       base_indicator_code, reporting_frequency, care_setting, metric_type, unit, measure_semantics,
       metric_value, is_statistical_outlier
FROM stage_activity
WHERE metric_value IS NOT NULL AND NOT is_negative_value
