-- Raw time text as a UTC instant: ISO-8601 starting yyyy-MM-dd, optional T/space time
-- with up to 6 fraction digits, optional Z or +HH:mm/-HH:mm (converted); else NULL.
WITH t AS (
  SELECT row_id, regexp_replace("timestamp", '^\s+|\s+$', '', 'g') AS s FROM clickstream_raw
), p AS (
  SELECT row_id, s,
         regexp_full_match(s, '(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?)?') AS ok,
         regexp_extract(s, '^(\d{4}-\d{2}-\d{2})', 1) AS d,
         regexp_extract(s, '^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2})', 1) AS hm,
         regexp_extract(s, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(?:\.\d{1,6})?)', 1) AS sec,
         regexp_extract(s, '(Z|[+-]\d{2}:\d{2})$', 1) AS z
  FROM t
)
SELECT row_id,
       CASE WHEN ok THEN make_timestamp(epoch_us(try_cast(
         d || ' ' || CASE WHEN hm = '' THEN '00:00' ELSE hm END || CASE WHEN sec = '' THEN ':00' ELSE sec END
         || CASE WHEN z = '' OR z = 'Z' THEN '+00:00' ELSE z END AS TIMESTAMPTZ))) END AS event_ts
FROM p
