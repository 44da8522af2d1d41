WITH copies AS (
    SELECT *, false AS was_stored FROM $silver_dedup
    UNION ALL BY NAME
    SELECT *, true AS was_stored FROM clean_events
)
SELECT * EXCLUDE (was_stored),
       CASE WHEN was_stored THEN 'kept'
            WHEN count(*) OVER (PARTITION BY run_id, event_id) = 1 THEN 'inserted'
            ELSE 'updated'
       END AS merge_action
FROM copies
QUALIFY row_number() OVER (
    PARTITION BY run_id, event_id
    ORDER BY kafka_offset DESC, kafka_timestamp DESC, kafka_partition DESC, kafka_topic DESC, was_stored DESC
) = 1
