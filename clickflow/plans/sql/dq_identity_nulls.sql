-- Rows missing the user id and rows missing the client id.
SELECT count(*) FILTER (WHERE user_id IS NULL) AS missing_user_id,
       count(*) FILTER (WHERE client_id IS NULL) AS missing_client_id
FROM event_log
