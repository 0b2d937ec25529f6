-- Critical alerts logged since 2025-08-31 01:55 UTC (five minutes before the check).
SELECT run_id, run_time, severity, alert_name, detail
FROM alerts_history
WHERE severity = 'critical'
  AND epoch_us(run_time) >= epoch_us(TIMESTAMPTZ '2025-08-31 01:55:00+00')
