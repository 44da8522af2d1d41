WITH checks AS (
    SELECT event_date,
           unnest(['multiple_purchase_short_time', 'high_amount_purchase', 'country_changed_purchase']) AS rule_name,
           unnest([short_time, high_amount, country_changed]) AS flagged
    FROM $flagged_purchases
),
daily AS (
    SELECT event_date, rule_name, count(*) AS purchase_count, count(*) FILTER (flagged) AS alert_count
    FROM checks
    GROUP BY ALL
)
SELECT d.*, d.alert_count / d.purchase_count AS alert_rate,
       sum(b.alert_count) / sum(b.purchase_count) AS baseline_rate,
       coalesce(d.alert_count * sum(b.purchase_count) > 2 * sum(b.alert_count) * d.purchase_count, false) AS is_spike
FROM daily d
LEFT JOIN daily b ON b.rule_name = d.rule_name AND d.event_date - b.event_date BETWEEN 1 AND 7
GROUP BY d.event_date, d.rule_name, d.purchase_count, d.alert_count
