SELECT run_id, snapshot_date, event_date,
       (dense_rank() OVER (PARTITION BY run_id ORDER BY (severity_score, alert_count, total_amount) DESC))::INT
           AS risk_rank,
       user_id, alert_count, rule_diversity, severity_score, total_amount
FROM $run_snapshot_mapping JOIN $user_day_scores USING (run_id)
WHERE run_id IN (SELECT run_id FROM run_catalog WHERE has_fraud_mart)
QUALIFY risk_rank <= 5
