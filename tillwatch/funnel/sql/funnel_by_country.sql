WITH counts AS (
    SELECT run_id, coalesce(country, 'unknown') AS country, event_date, step_name, prev_step,
           count(DISTINCT user_id) AS user_count
    FROM clean_events JOIN $funnel_steps ON step_name = event_type
    GROUP BY ALL
)
SELECT c.run_id, c.country, c.event_date, c.step_name, c.user_count, p.user_count AS prev_step_user_count,
       (20000 * c.user_count + p.user_count) // (2 * p.user_count) / 100 AS conversion_rate_from_prev
FROM counts c
LEFT JOIN counts p
    ON p.run_id = c.run_id AND p.event_date = c.event_date AND p.country = c.country AND p.step_name = c.prev_step
