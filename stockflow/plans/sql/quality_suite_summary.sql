SELECT run_id,
       min(TRY_CAST(executed_at AS TIMESTAMPTZ)) AT TIME ZONE 'UTC' AS first_executed_at,
       max(TRY_CAST(executed_at AS TIMESTAMPTZ)) AT TIME ZONE 'UTC' AS last_executed_at,
       count(*) AS total,
       count(*) FILTER (WHERE status = 'pass') AS passed,
       count(*) FILTER (WHERE status IS DISTINCT FROM 'pass') AS failed,
       count(*) FILTER (WHERE status IS DISTINCT FROM 'pass' AND severity = 'warn') AS warnings,
       count(*) FILTER (WHERE status IS DISTINCT FROM 'pass' AND coalesce(severity, 'error') = 'error') AS blocking,
       count(*) FILTER (WHERE status IS DISTINCT FROM 'pass' AND coalesce(severity, 'error') = 'error') = 0 AS may_publish
FROM quality_log
GROUP BY run_id
