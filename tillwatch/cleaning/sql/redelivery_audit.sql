SELECT run_id, event_id,
       count(*) AS delivery_count,
       count(DISTINCT (kafka_topic, kafka_partition)) AS partition_count,
       count(DISTINCT (event_time, event_type, user_id, session_id, product_id, search_query, amount, country))
           AS version_count,
       min(kafka_timestamp) AS first_delivered_at,
       max(kafka_timestamp) AS last_delivered_at,
       first(kafka_timestamp ORDER BY kafka_offset DESC, kafka_timestamp DESC) = max(kafka_timestamp) AS kept_is_newest
FROM (SELECT DISTINCT * FROM $silver_clean)
GROUP BY run_id, event_id
HAVING count(*) > 1
