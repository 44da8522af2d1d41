WITH pairs AS (
    SELECT run_id, session_id,
           epoch_us(event_time) - epoch_us(lag(event_time) OVER in_order) AS pause,
           session_id = lag(session_id) OVER in_order AS same_id,
           count(DISTINCT user_id) OVER (PARTITION BY run_id, session_id) AS id_users
    FROM clean_events
    WINDOW in_order AS (PARTITION BY run_id, user_id ORDER BY event_time, event_id)
)
SELECT run_id,
       count(pause) AS pair_count,
       count(*) FILTER (pause < 1800000000 AND NOT same_id) AS needless_splits,
       count(*) FILTER (pause >= 1800000000 AND same_id) AS missed_splits,
       count(DISTINCT session_id) AS session_ids,
       count(DISTINCT session_id) FILTER (id_users > 1) AS shared_session_ids
FROM pairs
GROUP BY run_id
