-- Per delivered file: lines, re-sent lines, late, future and unreadable event times.
WITH t AS (
  SELECT row_id, source_file, received_at, client_id, page_url, referrer, "timestamp", event_name, event_data, user_agent, regexp_replace("timestamp", '^\s+|\s+$', '', 'g') AS s FROM clickstream_raw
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
           NULL
         ) AS ts
  FROM p
), lines AS (
  SELECT source_file, count(*) AS line_count,
         max(received_at) AS received_at,
         count(*) FILTER (WHERE CAST(ts AS DATE) < strptime(regexp_extract(source_file, '(\d{8})', 1), '%Y%m%d')::DATE) AS late_rows,
         count(*) FILTER (WHERE epoch_us(ts) > epoch_us(received_at)) AS future_rows,
         count(*) FILTER (WHERE ts IS NULL) AS unparsed_rows
  FROM parsed GROUP BY source_file
), uniq AS (
  SELECT source_file, count(*) AS distinct_lines FROM (
    SELECT DISTINCT source_file, client_id, page_url, referrer, "timestamp", event_name, event_data, user_agent FROM parsed
  ) GROUP BY source_file
)
SELECT l.source_file, l.received_at, l.line_count, l.line_count - u.distinct_lines AS repeated_lines,
       l.late_rows, l.future_rows, l.unparsed_rows
FROM lines l JOIN uniq u USING (source_file)
