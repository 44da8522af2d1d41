WITH carts AS (
    SELECT run_id, user_id, session_id, product_id, count(*) AS add_count, max(event_time) AS last_added_at
    FROM clean_events
    WHERE event_type = 'add_to_cart' AND product_id IS NOT NULL
    GROUP BY ALL
),
runs AS (SELECT run_id, max(event_time) AS run_end FROM clean_events GROUP BY run_id)
SELECT c.*, epoch_us(run_end) - epoch_us(last_added_at) >= 86400000000 AS wait_complete
FROM carts c JOIN runs USING (run_id)
WHERE NOT EXISTS (
    SELECT 1 FROM clean_events p
    WHERE p.event_type = 'purchase' AND p.run_id = c.run_id AND p.user_id = c.user_id AND p.product_id = c.product_id
      AND epoch_us(p.event_time) - epoch_us(c.last_added_at) BETWEEN 0 AND 86400000000
)
