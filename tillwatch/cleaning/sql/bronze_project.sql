SELECT topic, kafka_partition, kafka_offset, record_timestamp AS kafka_timestamp,
       decode(record_key) AS message_key, decode(record_value) AS raw_json
FROM topic_records
