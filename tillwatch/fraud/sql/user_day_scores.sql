SELECT run_id, event_date, user_id, count(*) AS alert_count, count(DISTINCT rule_name) AS rule_diversity,
       count(*) + count(*) FILTER (severity = 'high') AS severity_score,
       round(coalesce(sum(amount), 0), 2) AS total_amount
FROM $fraud_alerts
GROUP BY ALL
