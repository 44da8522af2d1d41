SELECT run_id, event_date,
       (dense_rank() OVER (PARTITION BY run_id ORDER BY (severity_score, alert_count, total_amount) DESC))::INT
           AS risk_rank,
       * EXCLUDE (run_id, event_date)
FROM (SELECT * FROM $user_day_scores QUALIFY event_date = max(event_date) OVER (PARTITION BY run_id))
QUALIFY risk_rank <= 5
