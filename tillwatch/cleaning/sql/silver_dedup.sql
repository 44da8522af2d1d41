SELECT *
FROM $silver_clean
QUALIFY row_number() OVER (
    PARTITION BY run_id, event_id
    ORDER BY kafka_offset DESC, kafka_timestamp DESC, kafka_partition DESC, kafka_topic DESC
) = 1
