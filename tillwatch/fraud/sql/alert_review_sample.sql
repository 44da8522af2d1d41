SELECT run_id, alert_id, rule_name, severity, event_id, user_id, evidence,
       count(*) OVER (PARTITION BY run_id, rule_name, severity) AS stratum_size,
       stratum_size / least(stratum_size, 10) AS sample_weight
FROM $fraud_alerts
QUALIFY row_number() OVER (PARTITION BY run_id, rule_name, severity ORDER BY alert_id) <= 10
