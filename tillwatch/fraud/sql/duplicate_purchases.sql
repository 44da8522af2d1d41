WITH marked AS (
    SELECT *, coalesce(epoch_us(event_time) - epoch_us(lag(event_time) OVER alike) >= 300000000, true) AS opens
    FROM clean_events
    WHERE event_type = 'purchase' AND product_id IS NOT NULL AND amount > 0
    WINDOW alike AS (PARTITION BY run_id, user_id, product_id, amount ORDER BY event_time)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER alike AS series
    FROM marked
    WINDOW alike AS (PARTITION BY run_id, user_id, product_id, amount ORDER BY event_time)
)
SELECT run_id, user_id, product_id, amount, min(event_time) AS first_bought_at, max(event_time) AS last_bought_at,
       count(*) AS purchase_count, round(sum(amount) - amount, 2) AS excess_amount
FROM numbered
GROUP BY run_id, user_id, product_id, amount, series
HAVING count(*) > 1
