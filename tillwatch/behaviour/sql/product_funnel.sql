SELECT run_id, product_id,
       count(DISTINCT user_id) FILTER (event_type = 'view') AS view_users,
       count(DISTINCT user_id) FILTER (event_type = 'add_to_cart') AS cart_users,
       count(DISTINCT user_id) FILTER (event_type = 'purchase') AS purchase_users,
       round(coalesce(sum(amount) FILTER (event_type = 'purchase'), 0), 2) AS revenue,
       cart_users / nullif(view_users, 0) AS cart_rate,
       purchase_users / nullif(cart_users, 0) AS purchase_rate
FROM clean_events
WHERE event_type <> 'search' AND product_id IS NOT NULL
GROUP BY run_id, product_id
