WITH RECURSIVE moves AS (
    SELECT run_id, user_id, step_order, epoch_us(event_time) AS moment
    FROM clean_events JOIN $funnel_steps ON step_name = event_type
),
chains AS (
    SELECT run_id, user_id, step_order, moment AS started, moment FROM moves WHERE step_order = 1
    UNION ALL
    SELECT c.run_id, c.user_id, m.step_order, c.started, min(m.moment)
    FROM chains c
    JOIN moves m ON m.run_id = c.run_id AND m.user_id = c.user_id AND m.step_order = c.step_order + 1
                AND m.moment > c.moment AND m.moment <= c.started + 86400000000
    GROUP BY ALL
),
counts AS (
    SELECT run_id, step_name, step_order, count(DISTINCT user_id) AS user_count
    FROM (SELECT * FROM (SELECT DISTINCT run_id FROM clean_events), $funnel_steps)
    LEFT JOIN chains USING (run_id, step_order)
    GROUP BY ALL
)
SELECT *, user_count / nullif(first(user_count) OVER (PARTITION BY run_id ORDER BY step_order), 0) AS share_of_viewers
FROM counts
