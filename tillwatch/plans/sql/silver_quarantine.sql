SELECT DISTINCT run_id, topic, kafka_partition, kafka_offset, kafka_timestamp, message_key, raw_json, reason
FROM $parsed_records
WHERE reason IS NOT NULL
