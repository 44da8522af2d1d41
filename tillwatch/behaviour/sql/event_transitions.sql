WITH routes AS (
    SELECT run_id, user_id, session_id, list(event_type ORDER BY event_time, event_id) AS route
    FROM clean_events
    GROUP BY ALL
),
moves AS (
    SELECT run_id, user_id, session_id, unnest(['start'] || route) AS from_state, unnest(route || ['end']) AS to_state
    FROM routes
)
SELECT run_id, from_state, to_state,
       count(*) AS move_count,
       count(DISTINCT (user_id, session_id)) AS session_count,
       count(*) / sum(count(*)) OVER (PARTITION BY run_id, from_state) AS move_share
FROM moves
GROUP BY run_id, from_state, to_state
