-- Rows whose value is missing or not numeric (nan), negative or zero.
WITH v AS (
  SELECT row_id, value,
         CASE WHEN regexp_full_match(regexp_replace(value, '^\s+|\s+$', '', 'g'),
                                     '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(regexp_replace(value, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS num
  FROM event_log
)
SELECT row_id, value,
       CASE WHEN num IS NULL THEN 'nan' WHEN num < 0 THEN 'negative' ELSE 'zero' END AS issue
FROM v
WHERE num IS NULL OR num <= 0
