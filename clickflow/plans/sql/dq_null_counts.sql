-- NULL count per identity, order and value field of the flat export.
SELECT field, null_count FROM (
  SELECT 1 AS k, 'user_id' AS field, count(*) FILTER (WHERE user_id IS NULL) AS null_count FROM event_log
  UNION ALL SELECT 2, 'client_id', count(*) FILTER (WHERE client_id IS NULL) FROM event_log
  UNION ALL SELECT 3, 'transaction_id', count(*) FILTER (WHERE transaction_id IS NULL) FROM event_log
  UNION ALL SELECT 4, 'value', count(*) FILTER (WHERE value IS NULL) FROM event_log
  UNION ALL SELECT 5, 'currency', count(*) FILTER (WHERE currency IS NULL) FROM event_log
  UNION ALL SELECT 6, 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM event_log
) ORDER BY k
