SELECT run_id, event_id, event_time, event_type, user_id, session_id, product_id, search_query, amount, country,
       topic AS kafka_topic, kafka_partition, kafka_offset, kafka_timestamp,
       make_timestamp(epoch_us(event_time))::DATE AS event_date
FROM $parsed_records
WHERE reason IS NULL
