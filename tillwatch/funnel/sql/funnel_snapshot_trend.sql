WITH totals AS (
    SELECT run_id, snapshot_date, step_name, sum(user_count)::BIGINT AS user_days FROM $funnel_runs GROUP BY ALL
)
SELECT *,
       user_days / max(user_days) FILTER (step_name = 'view') OVER (PARTITION BY run_id) AS share_of_view,
       lag(user_days) OVER by_date AS prev_user_days,
       (user_days - lag(user_days) OVER by_date) / lag(user_days) OVER by_date AS change_ratio
FROM totals
WINDOW by_date AS (PARTITION BY step_name ORDER BY snapshot_date)
