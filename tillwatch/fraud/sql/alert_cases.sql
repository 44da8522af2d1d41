WITH marked AS (
    SELECT *, coalesce(epoch_us(event_time) - epoch_us(lag(event_time) OVER in_order) >= 1800000000, true) AS opens
    FROM $fraud_alerts
    WINDOW in_order AS (PARTITION BY run_id, user_id ORDER BY event_time)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY run_id, user_id ORDER BY event_time) AS case_number,
           row_number() OVER (PARTITION BY run_id, event_id) AS alert_of_purchase
    FROM marked
)
SELECT run_id, user_id, min(event_time) AS case_start, max(event_time) AS case_end, count(*) AS alert_count,
       count(DISTINCT event_id) AS purchase_count, count(DISTINCT rule_name) AS rule_diversity,
       count(*) + count(*) FILTER (severity = 'high') AS severity_score,
       round(coalesce(sum(amount) FILTER (alert_of_purchase = 1), 0), 2) AS amount_at_risk
FROM numbered
GROUP BY run_id, user_id, case_number
