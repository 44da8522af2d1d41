SELECT (row_number() OVER newest_first)::INT AS row_position, run_id, * EXCLUDE (run_id)
FROM clean_events
WINDOW newest_first AS (PARTITION BY run_id ORDER BY event_time DESC, event_id)
QUALIFY row_position <= 20
