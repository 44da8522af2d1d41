WITH daily AS (
    SELECT run_id, event_date, count(*) AS purchase_count, count(DISTINCT user_id) AS purchase_users,
           round(sum(amount), 2) AS total_purchase_amount,
           sum(alerts)::BIGINT AS alert_count,
           count(*) FILTER (alerts > 0) AS alerted_purchase_count,
           count(DISTINCT user_id) FILTER (alerts > 0) AS alerted_users
    FROM $flagged_purchases
    GROUP BY ALL
)
SELECT *,
       (20000 * alert_count + purchase_count) // (2 * purchase_count) / 100 AS alert_per_purchase_pct,
       (20000 * alerted_purchase_count + purchase_count) // (2 * purchase_count) / 100 AS alerted_purchase_pct
FROM daily
QUALIFY event_date = max(event_date) OVER (PARTITION BY run_id)
