-- uses: activity_dedupe_last
WITH centred AS (
    SELECT *, median(metric_value) OVER (PARTITION BY source_location_code, source_indicator_label) AS series_median
    FROM activity_dedupe_last
), spread AS (
    SELECT *, median(abs(metric_value - series_median))
                  OVER (PARTITION BY source_location_code, source_indicator_label) AS mad
    FROM centred
)
SELECT source_location_code, event_date, source_indicator_label, metric_value, series_median, mad,
       0.6745 * abs(metric_value - series_median) / mad AS score
FROM spread
WHERE mad > 0 AND 0.6745 * abs(metric_value - series_median) / mad > 10
