WITH raw_events AS (SELECT '20260410_01' AS run_id, * FROM $bronze_project),
clean_events AS $silver_dedup,
daily AS (
    SELECT run_id, event_date, count(*) AS event_count,
           count(*) FILTER (event_type = 'purchase') AS purchase_count,
           count(DISTINCT user_id) FILTER (event_type = 'view') AS view_users,
           count(DISTINCT user_id) FILTER (event_type = 'search') AS search_users,
           count(DISTINCT user_id) FILTER (event_type = 'add_to_cart') AS cart_users,
           count(DISTINCT user_id) FILTER (event_type = 'purchase') AS purchase_users
    FROM clean_events
    GROUP BY ALL
)
SELECT daily.*, count(alert_id) AS alert_count, count(DISTINCT event_id) AS alerted_purchase_count
FROM daily LEFT JOIN $fraud_alerts USING (run_id, event_date)
GROUP BY ALL
