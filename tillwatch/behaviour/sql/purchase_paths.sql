WITH turns AS (
    SELECT * FROM clean_events
    WINDOW in_order AS (PARTITION BY run_id, user_id, session_id ORDER BY event_time, event_id)
    QUALIFY event_type IS DISTINCT FROM lag(event_type) OVER in_order
),
routes AS (
    SELECT run_id, string_agg(event_type, '>' ORDER BY event_time, event_id) AS route
    FROM turns
    GROUP BY run_id, user_id, session_id
),
paths AS (
    SELECT run_id, split_part(route, 'purchase', 1) || 'purchase' AS event_path, count(*) AS session_count
    FROM routes
    WHERE contains(route, 'purchase')
    GROUP BY ALL
)
SELECT run_id,
       (row_number() OVER (PARTITION BY run_id ORDER BY session_count DESC, event_path))::INT AS path_rank,
       event_path, session_count,
       session_count / sum(session_count) OVER (PARTITION BY run_id) AS session_share
FROM paths
QUALIFY path_rank <= 20
