-- uses: ingestion_runs_build
SELECT source_name, max(fetched_at_utc) AS last_fetched
FROM ingestion_runs_build
GROUP BY source_name
HAVING max(fetched_at_utc) < (now() AT TIME ZONE 'UTC') - INTERVAL 7 DAY
