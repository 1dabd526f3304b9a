-- uses: activity_typed
WITH arrivals AS (
    SELECT *, lag(metric_value) OVER (
        PARTITION BY source_location_code, event_date, source_indicator_label ORDER BY row_id) AS before
    FROM activity_typed
    WHERE source_location_code IS NOT NULL AND event_date IS NOT NULL
      AND source_indicator_label IS NOT NULL AND metric_value IS NOT NULL
), observations AS (
    SELECT source_location_code, source_indicator_label, event_date, count(*) AS arrivals,
           count(*) FILTER (before <> metric_value) AS revisions,
           arg_min(metric_value, row_id) AS v0, arg_max(metric_value, row_id) AS v1
    FROM arrivals GROUP BY ALL
)
SELECT source_location_code, source_indicator_label, count(*) AS observations,
       sum(arrivals)::BIGINT AS arrivals, sum(revisions)::BIGINT AS revisions,
       count(*) FILTER (revisions > 0) AS observations_revised,
       count(*) FILTER (v1 > v0) AS raised, count(*) FILTER (v1 < v0) AS lowered,
       count(*) FILTER (revisions > 0 AND v1 = v0) AS restored,
       count(*) FILTER (v0 >= 0 AND v1 < 0) AS withdrawn,
       max(100.0 * abs(v1 - v0) / abs(v0)) FILTER (v0 <> 0) AS max_change_pct,
       max(event_date) FILTER (revisions > 0) AS last_revised_date
FROM observations GROUP BY ALL
