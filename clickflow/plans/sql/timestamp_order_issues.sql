-- Readable events out of range, or earlier than the previous readable line of the client in the same file.
WITH t AS (
  SELECT row_id, client_id, source_file, received_at, regexp_replace("timestamp", '^\s+|\s+$', '', 'g') AS s FROM clickstream_raw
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
), readable AS (
  SELECT row_id, client_id, source_file, received_at, ts,
         CASE WHEN client_id IS NOT NULL THEN lag(ts) OVER (PARTITION BY client_id, source_file ORDER BY row_id) END AS prev_ts
  FROM parsed WHERE ts IS NOT NULL
)
SELECT row_id, client_id, source_file, ts AS event_ts,
       CASE WHEN ts < TIMESTAMP '2025-09-01 00:00:00' OR epoch_us(ts) > epoch_us(received_at) THEN 'out_of_range'
            ELSE 'out_of_order' END AS issue
FROM readable
WHERE ts < TIMESTAMP '2025-09-01 00:00:00' OR epoch_us(ts) > epoch_us(received_at) OR prev_ts > ts
