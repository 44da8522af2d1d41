SELECT run_id, (row_number() OVER newest_first)::INT AS row_position, * EXCLUDE (run_id)
FROM raw_events
WINDOW newest_first AS (PARTITION BY run_id ORDER BY kafka_timestamp DESC, kafka_offset DESC, kafka_partition, topic)
QUALIFY row_position <= 20
