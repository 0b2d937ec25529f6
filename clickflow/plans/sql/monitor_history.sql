-- The 50 latest monitoring runs, ties by larger run_id, newest first.
SELECT run_id, run_date, run_time, total_events, bad_timestamps, bad_ts_pct, tx_count,
       tx_with_revenue, tx_with_revenue_ratio, total_revenue, duplicate_tx_count,
       session_raw_count, session_events_sum, session_mismatch_pct, overall_status, notes
FROM metrics_history
ORDER BY run_time DESC, run_id DESC
LIMIT 50
