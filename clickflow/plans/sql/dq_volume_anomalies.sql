-- Days more than 3 sample standard deviations from the mean day (zero days included).
WITH t AS (
  SELECT row_id, regexp_replace(event_timestamp, '^\s+|\s+$', '', 'g') AS s FROM event_log
), p AS (
  SELECT *,
         regexp_full_match(s, '(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?)?') AS ok,
         regexp_extract(s, '^(\d{4}-\d{2}-\d{2})', 1) AS d,
         regexp_extract(s, '^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2})', 1) AS hm,
         regexp_extract(s, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(?:\.\d{1,6})?)', 1) AS sec,
         regexp_extract(s, '(Z|[+-]\d{2}:\d{2})$', 1) AS z
  FROM t
), parsed AS (
  SELECT *,
         coalesce(
           CASE WHEN ok THEN make_timestamp(epoch_us(try_cast(
             d || ' ' || CASE WHEN hm = '' THEN '00:00' ELSE hm END || CASE WHEN sec = '' THEN ':00' ELSE sec END
             || CASE WHEN z = '' OR z = 'Z' THEN '+00:00' ELSE z END AS TIMESTAMPTZ))) END,
           CASE WHEN regexp_full_match(s, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}')
                THEN try_cast(substr(s, 7, 4) || '-' || substr(s, 1, 2) || '-' || substr(s, 4, 2) || ' ' || substr(s, 12, 5) || ':00' AS TIMESTAMP) END
         ) AS ts
  FROM p
), days AS (
  SELECT CAST(ts AS DATE) AS period_start, count(*) AS n FROM parsed WHERE ts IS NOT NULL GROUP BY 1
), cal AS (
  SELECT CAST(g AS DATE) AS period_start
  FROM (SELECT min(period_start) AS lo, max(period_start) AS hi FROM days) b,
       generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS gs(g)
), vol AS (
  SELECT cal.period_start, coalesce(days.n, 0) AS events FROM cal LEFT JOIN days USING (period_start)
), st AS (
  SELECT avg(events::DOUBLE) AS mean, stddev_samp(events::DOUBLE) AS std FROM vol
)
SELECT period_start, events, mean, std, (events - mean) / std AS z_score
FROM vol, st
WHERE std IS NOT NULL AND std <> 0 AND abs(events - mean) > 3 * std
