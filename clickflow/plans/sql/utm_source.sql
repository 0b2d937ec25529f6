-- The first utm?source= piece of the query string (after the first '?') and its value.
WITH q AS (
  SELECT row_id,
         CASE WHEN strpos(page_url, '?') > 0 THEN substr(page_url, strpos(page_url, '?') + 1) END AS query
  FROM clickstream_raw
), p AS (
  SELECT row_id, nullif(regexp_extract(query, '(?i)(?:^|&)(utm[^&]source=[^&]*)', 1), '') AS utm_source_param
  FROM q
)
SELECT row_id, utm_source_param,
       substr(utm_source_param, strpos(utm_source_param, '=') + 1) AS utm_source
FROM p
