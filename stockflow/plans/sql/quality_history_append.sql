SELECT log_seq, run_id, executed_at, test_name, model, test_type, severity, status, failing_rows,
       duration_seconds, description, message
FROM quality_log
