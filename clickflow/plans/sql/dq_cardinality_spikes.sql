-- Days whose distinct users more than doubled from the previous calendar day.
WITH t AS (
  SELECT row_id, user_id, regexp_replace(event_timestamp, '^\s+|\s+$', '', 'g') AS s FROM event_log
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
), dated AS (
  SELECT CAST(ts AS DATE) AS period_start, user_id FROM parsed WHERE ts IS NOT NULL
), cal AS (
  SELECT CAST(g AS DATE) AS period_start
  FROM (SELECT min(period_start) AS lo, max(period_start) AS hi FROM dated) b,
       generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS gs(g)
), users AS (
  SELECT period_start, count(DISTINCT user_id) AS n FROM dated GROUP BY 1
), series AS (
  SELECT cal.period_start, coalesce(users.n, 0) AS distinct_users,
         lag(coalesce(users.n, 0)) OVER (ORDER BY cal.period_start) AS previous_users
  FROM cal LEFT JOIN users USING (period_start)
)
SELECT period_start, distinct_users, previous_users
FROM series
WHERE previous_users IS NOT NULL AND distinct_users > 2 * previous_users
