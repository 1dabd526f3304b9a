-- uses: activity_typed, activity_dedupe_last, ingestion_runs_build
SELECT t.landing_file, any_value(r.run_id) AS run_id, any_value(r.fetched_at_utc) AS fetched_at_utc,
       any_value(r.sha256) AS sha256, count(*) AS rows_landed,
       count(*) FILTER (t.source_location_code IS NULL OR t.event_date IS NULL
                        OR t.source_indicator_label IS NULL OR t.metric_value IS NULL) AS rows_incomplete,
       count(*) FILTER (k.row_id IS NULL AND t.source_location_code IS NOT NULL AND t.event_date IS NOT NULL
                        AND t.source_indicator_label IS NOT NULL AND t.metric_value IS NOT NULL) AS rows_superseded,
       count(k.row_id) AS rows_staged,
       count(k.row_id) FILTER (k.metric_value < 0) AS rows_withdrawing,
       min(k.event_date) AS first_event_date, max(k.event_date) AS last_event_date
FROM activity_typed t
LEFT JOIN activity_dedupe_last k USING (row_id)
LEFT JOIN (SELECT * FROM ingestion_runs_build QUALIFY row_number() OVER (PARTITION BY landing_path ORDER BY line_no) = 1) r
       ON r.landing_path = t.landing_file
GROUP BY t.landing_file
