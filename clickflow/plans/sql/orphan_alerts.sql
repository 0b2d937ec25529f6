-- Alerts whose run_id has no metrics row, repeats kept.
SELECT a.run_id, a.run_time, a.severity, a.alert_name, a.detail
FROM alerts_history a
WHERE NOT EXISTS (SELECT 1 FROM metrics_history m WHERE m.run_id = a.run_id)
