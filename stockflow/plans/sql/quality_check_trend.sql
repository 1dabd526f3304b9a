WITH marked AS (
    SELECT *, status <> 'pass' AS bad,
           row_number() OVER (PARTITION BY test_name ORDER BY log_seq)
           - row_number() OVER (PARTITION BY test_name, status <> 'pass' ORDER BY log_seq) AS streak
    FROM quality_log
), streaks AS (
    SELECT test_name, bad, count(*) AS n, max(log_seq) AS seq, arg_min(executed_at, log_seq) AS since,
           arg_max(status, log_seq) AS status
    FROM marked GROUP BY test_name, bad, streak
)
SELECT test_name, sum(n)::BIGINT AS results, coalesce(sum(n) FILTER (bad), 0)::BIGINT AS bad_results,
       arg_max(status, seq) AS current_status, arg_max(n, seq) AS current_streak,
       CASE WHEN arg_max(bad, seq) THEN arg_max(since, seq)::TIMESTAMPTZ AT TIME ZONE 'UTC' END AS bad_since,
       count(*) FILTER (bad) AS bad_streaks, coalesce(max(n) FILTER (bad), 0) AS longest_bad_streak
FROM streaks GROUP BY test_name
