-- Every row whose non-NULL transaction id occurs on two or more rows.
SELECT row_id, transaction_id
FROM event_log
WHERE transaction_id IN (
  SELECT transaction_id FROM event_log WHERE transaction_id IS NOT NULL
  GROUP BY transaction_id HAVING count(*) > 1
)
