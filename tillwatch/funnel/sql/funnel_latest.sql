SELECT run_id, step_order, event_date, step_name, user_count, prev_step_user_count, conversion_rate_from_prev
FROM $funnel_mart JOIN $funnel_steps USING (step_name)
QUALIFY event_date = max(event_date) OVER (PARTITION BY run_id)
