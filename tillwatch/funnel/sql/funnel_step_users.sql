SELECT run_id, event_date, event_type AS step_name, count(DISTINCT user_id) AS user_count
FROM clean_events
GROUP BY ALL
