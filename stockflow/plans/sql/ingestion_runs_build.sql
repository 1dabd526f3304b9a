WITH records AS (
    SELECT line_no,
           line ->> '$.run_id' AS run_id,
           line ->> '$.source_name' AS source_name,
           line ->> '$.url' AS url,
           TRY_CAST(line ->> '$.fetched_at_utc' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS fetched_at_utc,
           line ->> '$.landing_path' AS landing_path,
           TRY_CAST(line ->> '$.bytes_downloaded' AS BIGINT) AS bytes_downloaded,
           line ->> '$.sha256' AS sha256,
           TRY_CAST(line ->> '$.http_status' AS BIGINT) AS http_status,
           TRY_CAST(line ->> '$.attempts' AS BIGINT) AS attempts,
           TRY_CAST(line ->> '$.duration_seconds' AS DOUBLE) AS duration_seconds,
           TRY_CAST(line ->> '$.from_cache' AS BOOLEAN) AS from_cache
    FROM manifest_lines
    WHERE json_valid(line) AND json_type(line) = 'OBJECT'
)
SELECT *,
       row_number() OVER (PARTITION BY source_name ORDER BY line_no) = 1
       OR NOT coalesce(sha256 = lag(sha256) OVER (PARTITION BY source_name ORDER BY line_no), false) AS content_changed
FROM records
