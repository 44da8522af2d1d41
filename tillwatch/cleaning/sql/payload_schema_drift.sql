WITH records AS MATERIALIZED (
    SELECT DISTINCT * FROM raw_events WHERE try(json_type(raw_json)) = 'OBJECT'
),
fields AS (
    SELECT run_id, kafka_timestamp, field.key AS field_name,
           CASE WHEN field.type = 'VARCHAR' THEN 'string'
                WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(field.type)
           END AS json_kind
    FROM records, json_each(records.raw_json) AS field
    QUALIFY row_number() OVER (
        PARTITION BY run_id, topic, kafka_partition, kafka_offset, kafka_timestamp, field.key ORDER BY field.id DESC
    ) = 1
)
SELECT run_id, field_name, json_kind,
       CASE WHEN field_name NOT IN ('event_id', 'event_time', 'event_type', 'user_id', 'session_id',
                                    'product_id', 'search_query', 'amount', 'country') THEN 'unknown_field'
            WHEN json_kind IN ('null', if(field_name = 'amount', 'number', 'string')) THEN 'expected'
            ELSE 'wrong_kind'
       END AS field_status,
       count(*) AS record_count,
       min(kafka_timestamp) AS first_seen_at
FROM fields
GROUP BY ALL
