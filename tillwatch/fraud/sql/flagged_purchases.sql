-- Every purchase with the one before it, and the rules that it meets.
WITH history AS (
    SELECT *,
           lag(event_id) OVER in_order AS prev_event_id,
           lag(event_time) OVER in_order AS prev_event_time,
           lag(country) OVER in_order AS prev_country,
           lag(country, 2) OVER in_order AS earlier_country,
           (floor(epoch_us(event_time) / 1e6) - floor(epoch_us(prev_event_time) / 1e6))::BIGINT AS gap_sec
    FROM clean_events
    WHERE event_type = 'purchase'
    WINDOW in_order AS (PARTITION BY run_id, user_id ORDER BY event_time, event_id)
)
SELECT *,
       coalesce(gap_sec <= 300, false) AS short_time,
       coalesce(amount >= 480, false) AS high_amount,
       coalesce(country <> prev_country, false) AS country_changed,
       short_time::INT + high_amount::INT + country_changed::INT AS alerts
FROM history
