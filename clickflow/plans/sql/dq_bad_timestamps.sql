-- Export rows whose time text is present (not NULL, not '') but unreadable.
WITH t AS (
  SELECT row_id, event_timestamp, regexp_replace(event_timestamp, '^\s+|\s+$', '', 'g') AS s FROM event_log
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
)
SELECT row_id, event_timestamp FROM parsed
WHERE event_timestamp IS NOT NULL AND event_timestamp <> '' AND ts IS NULL
