SELECT run_id, to_timestamp(floor(epoch_us(event_time) / 3600e6) * 3600) AS window_start,
       count(*) FILTER (event_type = 'view') AS view_count,
       count(*) FILTER (event_type = 'search') AS search_count,
       count(*) FILTER (event_type = 'add_to_cart') AS cart_count,
       count(*) FILTER (event_type = 'purchase') AS purchase_count,
       round(coalesce(sum(amount) FILTER (event_type = 'purchase'), 0), 2) AS revenue
FROM clean_events
GROUP BY ALL
