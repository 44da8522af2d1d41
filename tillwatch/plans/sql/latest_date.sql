SELECT run_id, max(event_date) AS event_date FROM clean_events GROUP BY run_id
