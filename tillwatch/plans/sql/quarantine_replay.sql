WITH rejected AS MATERIALIZED (SELECT * FROM $parsed_records WHERE reason <> 'not_json_object'),
mended AS (
    SELECT run_id,
           coalesce(event_id, raw_json ->> 'eventId') AS event_id,
           coalesce(event_time, CASE WHEN regexp_full_match(raw_json ->> 'event_time', '\d{10}|\d{13}')
               THEN epoch_ms(rpad(raw_json ->> 'event_time', 13, '0')::BIGINT) AT TIME ZONE 'UTC'
           END) AS event_time,
           lower(trim(event_type, ' ')) AS event_type,
           coalesce(user_id, message_key) AS user_id,
           session_id, product_id, search_query, amount, country,
           topic AS kafka_topic, kafka_partition, kafka_offset, kafka_timestamp
    FROM rejected
)
SELECT *, make_timestamp(epoch_us(event_time))::DATE AS event_date
FROM mended
WHERE event_id IS NOT NULL AND event_time IS NOT NULL AND user_id IS NOT NULL AND session_id IS NOT NULL
  AND event_type IN ('view', 'search', 'add_to_cart', 'purchase')
QUALIFY row_number() OVER (
    PARTITION BY run_id, event_id
    ORDER BY kafka_offset DESC, kafka_timestamp DESC, kafka_partition DESC, kafka_topic DESC
) = 1
