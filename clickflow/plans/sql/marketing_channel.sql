-- Channel: lower-cased UTM source, else direct, organic search, social or referral by referrer words.
WITH q AS (
  SELECT row_id, referrer,
         CASE WHEN strpos(page_url, '?') > 0 THEN substr(page_url, strpos(page_url, '?') + 1) END AS query
  FROM clickstream_raw
), p AS (
  SELECT row_id, referrer, lower(referrer) AS ref,
         nullif(regexp_extract(query, '(?i)(?:^|&)(utm[^&]source=[^&]*)', 1), '') AS param
  FROM q
)
SELECT row_id,
       CASE WHEN param IS NOT NULL THEN lower(substr(param, strpos(param, '=') + 1))
            WHEN referrer IS NULL OR referrer = '' THEN 'direct'
            WHEN ref LIKE '%google%' OR ref LIKE '%bing%' OR ref LIKE '%yahoo%' OR ref LIKE '%duckduckgo%'
              THEN 'organic_search'
            WHEN ref LIKE '%facebook%' OR ref LIKE '%instagram%' OR ref LIKE '%t.co%' OR ref LIKE '%twitter%'
                 OR ref LIKE '%linkedin%' OR ref LIKE '%pinterest%' THEN 'social'
            ELSE 'referral' END AS channel
FROM p
