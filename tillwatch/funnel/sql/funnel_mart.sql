-- Integer division rounds the percentage half up exactly.
WITH counts AS (SELECT * FROM $funnel_step_users JOIN $funnel_steps USING (step_name))
SELECT c.run_id, c.event_date, c.step_name, c.user_count, p.user_count AS prev_step_user_count,
       (20000 * c.user_count + p.user_count) // (2 * p.user_count) / 100 AS conversion_rate_from_prev
FROM counts c
LEFT JOIN counts p ON p.run_id = c.run_id AND p.event_date = c.event_date AND p.step_name = c.prev_step
