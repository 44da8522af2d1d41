SELECT run_id, * EXCLUDE (run_id), min(run_id) OVER copies AS first_run_id, count(*) OVER copies AS run_count
FROM clean_events
WINDOW copies AS (PARTITION BY event_id)
QUALIFY run_id = max(run_id) OVER copies
