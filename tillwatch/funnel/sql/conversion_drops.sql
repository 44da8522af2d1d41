WITH counts AS (SELECT event_date, step_name, sum(user_count)::BIGINT AS users FROM $funnel_step_users GROUP BY ALL),
days AS (
    SELECT p.event_date, s.step_name, coalesce(c.users, 0) AS user_count, p.users AS prev_step_user_count
    FROM counts p
    JOIN $funnel_steps s ON s.prev_step = p.step_name
    LEFT JOIN counts c ON c.event_date = p.event_date AND c.step_name = s.step_name
),
expected AS (
    SELECT d.*, d.prev_step_user_count * (sum(b.user_count) / sum(b.prev_step_user_count)) AS expected_users
    FROM days d
    LEFT JOIN days b ON b.step_name = d.step_name AND d.event_date - b.event_date BETWEEN 1 AND 7
    GROUP BY d.event_date, d.step_name, d.user_count, d.prev_step_user_count
)
SELECT *, (user_count - expected_users) / nullif(sqrt(expected_users), 0) AS z_score,
       coalesce(z_score <= -3, false) AS is_drop
FROM expected
