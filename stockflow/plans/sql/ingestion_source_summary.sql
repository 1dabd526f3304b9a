-- uses: ingestion_runs_build
SELECT source_name, count(*) AS fetches, count(*) FILTER (WHERE content_changed) AS changed_fetches,
       count(*) FILTER (WHERE from_cache) AS cached_fetches, min(fetched_at_utc) AS first_fetched,
       max(fetched_at_utc) AS last_fetched, sum(bytes_downloaded) AS bytes_downloaded,
       max(attempts) AS max_attempts
FROM ingestion_runs_build
GROUP BY source_name
