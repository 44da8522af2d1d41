SELECT run_id, user_id, session_id,
       min(event_time) AS session_start,
       max(event_time) AS session_end,
       first(event_type ORDER BY event_time, event_id) AS entry_type,
       last(event_type ORDER BY event_time, event_id) AS exit_type,
       count(*) FILTER (event_type = 'view') AS view_count,
       count(*) FILTER (event_type = 'search') AS search_count,
       count(*) FILTER (event_type = 'add_to_cart') AS cart_count,
       count(*) FILTER (event_type = 'purchase') AS purchase_count,
       count(DISTINCT product_id) AS product_count,
       round(coalesce(sum(amount) FILTER (event_type = 'purchase'), 0), 2) AS revenue
FROM clean_events
GROUP BY run_id, user_id, session_id
