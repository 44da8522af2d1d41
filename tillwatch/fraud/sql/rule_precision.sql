WITH checks AS (
    SELECT run_id, is_fraud,
           unnest(['multiple_purchase_short_time', 'high_amount_purchase', 'country_changed_purchase', 'any_rule'])
               AS rule_name,
           unnest([short_time, high_amount, country_changed, alerts > 0]) AS flagged
    FROM $flagged_purchases JOIN $purchase_verdicts USING (event_id)
)
SELECT run_id, rule_name,
       count(*) FILTER (flagged AND is_fraud) AS true_alerts,
       count(*) FILTER (flagged AND NOT is_fraud) AS false_alerts,
       count(*) FILTER (NOT flagged AND is_fraud) AS missed_frauds,
       true_alerts / nullif(true_alerts + false_alerts, 0) AS alert_precision,
       true_alerts / nullif(true_alerts + missed_frauds, 0) AS fraud_recall
FROM checks
GROUP BY run_id, rule_name
