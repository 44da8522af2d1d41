SELECT run_id, event_id, user_id, event_time, gap_sec AS seconds_from_prev,
       count(*) OVER last_5m AS purchases_5m,
       count(*) OVER last_24h AS purchases_24h,
       round(coalesce(sum(amount) OVER last_24h, 0), 2) AS amount_24h,
       count(DISTINCT country) OVER last_24h AS countries_24h
FROM $flagged_purchases
WINDOW last_5m AS (PARTITION BY run_id, user_id ORDER BY epoch_us(event_time) RANGE 300000000 PRECEDING),
       last_24h AS (PARTITION BY run_id, user_id ORDER BY epoch_us(event_time) RANGE 86400000000 PRECEDING)
