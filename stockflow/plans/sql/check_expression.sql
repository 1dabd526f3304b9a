-- uses: activity_typed
SELECT * FROM activity_typed WHERE NOT (metric_value >= 0)
