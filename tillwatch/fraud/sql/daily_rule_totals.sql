SELECT run_id, event_date, rule_name, count(*) AS alert_count, count(DISTINCT event_id) AS purchase_events,
       count(DISTINCT user_id) AS users, round(coalesce(sum(amount), 0), 2) AS total_amount
FROM $fraud_alerts
GROUP BY ALL
