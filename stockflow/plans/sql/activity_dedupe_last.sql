-- uses: activity_typed
SELECT row_id, location_name, source_location_code, event_date, source_indicator_label, metric_value
FROM activity_typed
WHERE source_location_code IS NOT NULL
  AND event_date IS NOT NULL
  AND source_indicator_label IS NOT NULL
  AND metric_value IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY source_location_code, event_date, source_indicator_label ORDER BY row_id DESC) = 1
