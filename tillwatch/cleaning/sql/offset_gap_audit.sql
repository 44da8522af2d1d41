WITH offsets AS (
    SELECT run_id, topic, kafka_partition, kafka_offset, count(DISTINCT kafka_timestamp) > 1 AS reused
    FROM raw_events
    GROUP BY ALL
),
gaps AS (
    SELECT run_id, topic, kafka_partition, 'missing' AS issue, kafka_offset + 1 AS first_offset,
           lead(kafka_offset) OVER in_order - 1 AS last_offset
    FROM offsets
    WINDOW in_order AS (PARTITION BY run_id, topic, kafka_partition ORDER BY kafka_offset)
    QUALIFY last_offset >= first_offset
),
islands AS (
    SELECT *, kafka_offset - row_number() OVER in_order AS island
    FROM offsets
    WHERE reused
    WINDOW in_order AS (PARTITION BY run_id, topic, kafka_partition ORDER BY kafka_offset)
),
ranges AS (
    SELECT * FROM gaps
    UNION ALL
    SELECT run_id, topic, kafka_partition, 'reused', min(kafka_offset), max(kafka_offset)
    FROM islands
    GROUP BY run_id, topic, kafka_partition, island
)
SELECT *, last_offset - first_offset + 1 AS offset_count FROM ranges
