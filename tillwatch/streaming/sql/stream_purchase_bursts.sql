WITH windowed AS (
    SELECT run_id, user_id, amount, floor(epoch_us(event_time) / 300e6) * 300 - unnest([0, 300]) AS start_sec
    FROM clean_events
    WHERE event_type = 'purchase'
)
SELECT run_id, user_id, to_timestamp(start_sec) AS window_start, to_timestamp(start_sec + 600) AS window_end,
       count(*) AS purchase_count, round(coalesce(sum(amount), 0), 2) AS total_amount
FROM windowed
GROUP BY ALL
HAVING count(*) >= 3
