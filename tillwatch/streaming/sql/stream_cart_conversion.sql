SELECT c.run_id, c.event_id AS cart_event_id, c.user_id, c.product_id, c.event_time AS cart_time,
       p.event_id AS purchase_event_id, p.event_time AS purchase_time
FROM clean_events c
LEFT JOIN clean_events p
    ON p.event_type = 'purchase' AND p.run_id = c.run_id AND p.user_id = c.user_id AND p.product_id = c.product_id
   AND p.event_time >= c.event_time AND epoch_us(p.event_time) < epoch_us(c.event_time) + 1800000000
WHERE c.event_type = 'add_to_cart' AND c.product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY c.run_id, c.event_id ORDER BY p.event_time, p.event_id) = 1
