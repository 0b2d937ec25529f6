-- Readable raw times counted by the zone form written at the end of their text.
WITH t AS (
  SELECT row_id, regexp_replace("timestamp", '^\s+|\s+$', '', 'g') AS s FROM clickstream_raw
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
)
SELECT CASE WHEN s LIKE '%Z' THEN 'Z' WHEN z <> '' THEN z ELSE 'none' END AS zone,
       count(*) AS events, min(ts) AS first_ts, max(ts) AS last_ts
FROM parsed
WHERE ts IS NOT NULL
GROUP BY 1
