-- uses: activity_dedupe_last, indicator_label_decompose, activity_outlier_flags
SELECT d.source_location_code, d.location_name, d.event_date, d.source_indicator_label,
       l.indicator_code, l.base_indicator_code, l.reporting_frequency, l.care_setting, l.metric_type,
       l.unit, l.measure_semantics, d.metric_value,
       o.source_location_code IS NOT NULL AS is_statistical_outlier,
       d.metric_value < 0 AS is_negative_value
FROM activity_dedupe_last AS d
JOIN indicator_label_decompose AS l ON l.source_indicator_label = d.source_indicator_label
LEFT JOIN activity_outlier_flags AS o
       ON o.source_location_code = d.source_location_code
      AND o.event_date = d.event_date
      AND o.source_indicator_label = d.source_indicator_label
