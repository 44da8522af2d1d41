WITH delays AS (SELECT *, (epoch_us(kafka_timestamp) - epoch_us(event_time)) / 1e6 AS delay FROM clean_events)
SELECT run_id, event_date,
       CASE WHEN delay < 0 THEN 'early'
            WHEN delay < 60 THEN 'under_minute'
            WHEN delay < 3600 THEN 'under_hour'
            WHEN delay < 86400 THEN 'under_day'
            ELSE 'day_or_more'
       END AS delay_band,
       count(*) AS event_count,
       count(*) FILTER (event_type = 'purchase') AS purchase_count,
       count(*) FILTER (make_timestamp(epoch_us(kafka_timestamp))::DATE > event_date) AS later_day_count,
       max(delay) AS max_delay_sec
FROM delays
GROUP BY ALL
