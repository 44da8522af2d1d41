WITH purchases AS (
    SELECT *, run_id = (SELECT max(run_id) FROM clean_events) AS retuned FROM $flagged_purchases
),
checks AS (
    SELECT run_id, event_date, user_id,
           unnest(['multiple_purchase_short_time', 'high_amount_purchase', 'country_changed_purchase']) AS rule_name,
           unnest([gap_sec <= if(retuned, 60, 300), amount >= if(retuned, 450, 480), country_changed]) AS flagged,
           unnest([gap_sec <= 120, amount >= 480, true]) AS severe
    FROM purchases
)
SELECT run_id, event_date, rule_name, if(severe, 'high', 'medium') AS severity,
       count(*) AS alert_count, count(DISTINCT user_id) AS users
FROM checks
WHERE flagged
GROUP BY ALL
