WITH newest AS (
    SELECT run_id FROM quality_log
    ORDER BY TRY_CAST(executed_at AS TIMESTAMPTZ) DESC NULLS LAST, log_seq DESC
    LIMIT 1
), run AS (
    SELECT * FROM quality_log WHERE run_id = (SELECT run_id FROM newest)
)
SELECT CAST(row_number() OVER (ORDER BY status = 'pass', test_name NULLS LAST, log_seq) AS INTEGER) AS position,
       run_id, test_name, model, test_type, severity, status, failing_rows,
       count(*) FILTER (WHERE status = 'pass') OVER () AS passed, count(*) OVER () AS total
FROM run
