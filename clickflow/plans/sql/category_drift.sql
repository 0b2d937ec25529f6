-- Each later day's event-type shares against the first seven dates' shares.
WITH t AS (
  SELECT row_id, event_name, regexp_replace(event_timestamp, '^\s+|\s+$', '', 'g') AS s FROM event_log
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
), counts AS (
  SELECT CAST(ts AS DATE) AS period_start, lower(event_name) AS category, count(*) AS n
  FROM parsed WHERE ts IS NOT NULL GROUP BY 1, 2
), d0 AS (SELECT min(period_start) AS d0 FROM counts),
base AS (
  SELECT category, sum(n) AS bn FROM counts, d0 WHERE period_start < d0 + 7 GROUP BY category
), base_share AS (
  SELECT category, bn::DOUBLE / sum(bn) OVER () AS baseline_share FROM base
), later AS (
  SELECT period_start, category, n FROM counts, d0 WHERE period_start >= d0 + 7
), totals AS (
  SELECT period_start, sum(n) AS dt FROM later GROUP BY 1
), grid AS (
  SELECT period_start, category FROM later
  UNION
  SELECT totals.period_start, base_share.category FROM totals, base_share
)
SELECT g.period_start, g.category,
       coalesce(l.n, 0)::DOUBLE / t.dt AS day_share,
       coalesce(b.baseline_share, 0.0) AS baseline_share,
       coalesce(l.n, 0)::DOUBLE / t.dt - coalesce(b.baseline_share, 0.0) AS drift
FROM grid g
JOIN totals t ON t.period_start = g.period_start
LEFT JOIN later l ON l.period_start = g.period_start AND l.category IS NOT DISTINCT FROM g.category
LEFT JOIN base_share b ON b.category IS NOT DISTINCT FROM g.category
