SELECT * FROM $daily_rule_totals
QUALIFY event_date = max(event_date) OVER (PARTITION BY run_id)
