SELECT run_id, event_id, event_date, event_time, user_id, session_id, product_id, amount, country
FROM clean_events
WHERE event_type = 'purchase'
