-- Transactions whose rows carry more than one currency, compared trimmed and upper-cased.
WITH c AS (
  SELECT transaction_id, upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')) AS cur
  FROM event_log
  WHERE transaction_id IS NOT NULL AND currency IS NOT NULL
)
SELECT transaction_id, list_sort(list_distinct(list(cur))) AS currencies, count(*) AS rows
FROM c
GROUP BY transaction_id
HAVING count(DISTINCT cur) > 1
