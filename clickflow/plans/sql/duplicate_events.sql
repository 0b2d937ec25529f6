-- Groups of identical raw lines (seven columns, NULL equal to NULL) with more than one member.
SELECT min(row_id) AS first_row_id, client_id, page_url, referrer, "timestamp", event_name,
       event_data, user_agent, count(*) AS copies, max(row_id) AS last_row_id,
       count(DISTINCT source_file) AS files
FROM clickstream_raw
GROUP BY client_id, page_url, referrer, "timestamp", event_name, event_data, user_agent
HAVING count(*) > 1
