-- Each run's volume against mean and sample std of the 7 runs before it.
WITH w AS (
  SELECT run_id, run_date, total_events,
         avg(total_events::DOUBLE) OVER prev7 AS trailing_mean,
         stddev_samp(total_events::DOUBLE) OVER prev7 AS std_raw,
         count(*) OVER prev7 AS n
  FROM metrics_history
  WINDOW prev7 AS (ORDER BY run_time, run_id ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
), s AS (
  SELECT *, CASE WHEN n >= 2 THEN std_raw END AS trailing_std FROM w
), z AS (
  SELECT *, CASE WHEN trailing_std IS NOT NULL AND trailing_std <> 0
                 THEN (total_events - trailing_mean) / trailing_std END AS z_score
  FROM s
)
SELECT run_id, run_date, total_events, trailing_mean, trailing_std, z_score,
       coalesce(abs(z_score) > 3, false) AS is_anomaly
FROM z
