SELECT run_id, user_id, count(*) AS approx_event_count,
       (sum(count(*)) OVER (PARTITION BY run_id))::BIGINT AS run_events
FROM clean_events
GROUP BY run_id, user_id
QUALIFY 100 * approx_event_count >= run_events
