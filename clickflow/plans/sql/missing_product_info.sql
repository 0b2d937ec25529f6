-- Purchase rows (purchase, transaction, order_complete) without a product id.
SELECT row_id, transaction_id, event_name
FROM event_log
WHERE lower(event_name) IN ('purchase', 'transaction', 'order_complete')
  AND (product_id IS NULL OR regexp_replace(product_id, '^\s+|\s+$', '', 'g') = '')
