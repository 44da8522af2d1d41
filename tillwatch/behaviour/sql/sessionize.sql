WITH marked AS (
    SELECT run_id, event_id, user_id, event_time,
           coalesce(epoch_us(event_time) - epoch_us(lag(event_time) OVER in_order) >= 1800000000, true) AS opens
    FROM clean_events
    WINDOW in_order AS (PARTITION BY run_id, user_id ORDER BY event_time)
)
SELECT run_id, event_id, user_id, event_time,
       count(*) FILTER (opens) OVER so_far AS session_number,
       max(event_time) FILTER (opens) OVER so_far AS session_start
FROM marked
WINDOW so_far AS (PARTITION BY run_id, user_id ORDER BY event_time)
