-- Values present but not plain numeric text: how many, and the first offender.
WITH bad AS (
  SELECT row_id, value FROM event_log
  WHERE value IS NOT NULL
    AND NOT regexp_full_match(regexp_replace(value, '^\s+|\s+$', '', 'g'),
                              '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
)
SELECT count(*) AS bad_values,
       min(row_id) AS first_row_id,
       arg_min(value, row_id) AS first_value,
       CASE WHEN count(*) > 0 THEN 'value_parse_error' END AS issue
FROM bad
