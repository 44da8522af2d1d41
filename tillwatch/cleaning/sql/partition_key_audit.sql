WITH described AS (
    SELECT run_id, topic, kafka_partition, message_key,
           count(DISTINCT kafka_partition) OVER (PARTITION BY run_id, topic, message_key) AS homes,
           count(*) OVER (PARTITION BY run_id, topic, kafka_partition, message_key) AS key_rows,
           count(*) OVER (PARTITION BY run_id, topic) AS topic_rows
    FROM raw_events
)
SELECT run_id, topic, kafka_partition, count(*) AS row_count, count(DISTINCT message_key) AS key_count,
       count(DISTINCT message_key) FILTER (homes > 1) AS straying_keys,
       max(key_rows) FILTER (message_key IS NOT NULL) / count(*) AS top_key_share,
       count(*) / max(topic_rows) AS row_share
FROM described
GROUP BY ALL
