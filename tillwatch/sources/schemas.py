"""Explicit schemas for the inputs and the stored layers.

Schemas are never inferred, so numeric run IDs remain strings and empty layers keep their columns.
"""

TOPIC_RECORDS = """
    topic string, kafka_partition int, kafka_offset bigint, record_timestamp timestamp,
    timestamp_type int, record_key binary, record_value binary
"""

RAW_EVENTS = """
    run_id string, topic string, kafka_partition int, kafka_offset bigint, kafka_timestamp timestamp,
    message_key string, raw_json string
"""

# Messages written by another job, using the Kafka source's `partition` and `offset` column names.
STORED_MESSAGES = """
    topic string, partition int, offset bigint, kafka_timestamp timestamp, message_key string, raw_json string
"""

CLEAN_EVENTS = """
    run_id string, event_id string, event_time timestamp, event_type string, user_id string,
    session_id string, product_id string, search_query string, amount double, country string,
    kafka_topic string, kafka_partition int, kafka_offset bigint, kafka_timestamp timestamp, event_date date
"""

QUARANTINE = f"{RAW_EVENTS}, reason string"

EVENT_HISTORY = f"{CLEAN_EVENTS}, run_ids array<string>"

FUNNEL_MART = """
    run_id string, event_date date, step_name string, user_count bigint, prev_step_user_count bigint,
    conversion_rate_from_prev double
"""

FRAUD_MART = """
    run_id string, alert_id string, event_date date, event_time timestamp, event_id string, user_id string,
    session_id string, rule_name string, severity string, evidence string, amount double, country string,
    detected_at timestamp
"""

USER_SKETCHES = "run_id string, event_date date, step_name string, event_count bigint, user_sketch binary"

TRAFFIC = """
    run_id string, window_start timestamp, view_count bigint, search_count bigint, cart_count bigint,
    purchase_count bigint, revenue double, event_date date
"""

BURSTS = """
    run_id string, user_id string, window_start timestamp, window_end timestamp, purchase_count bigint,
    total_amount double, event_date date
"""

SESSIONS = """
    run_id string, user_id string, session_start timestamp, session_end timestamp, event_count bigint,
    purchase_count bigint, batch_id bigint, event_date date
"""

CART_CONVERSIONS = """
    run_id string, cart_event_id string, user_id string, product_id string, cart_time timestamp,
    purchase_event_id string, purchase_time timestamp, event_date date
"""

PURCHASE_LABELS = (
    "event_id string, labeled_at timestamp, is_fraud boolean, label_source string"
)

RUN_CATALOG = """
    run_id string, export_listed boolean, folder_exists boolean, has_funnel_mart boolean, has_fraud_mart boolean
"""
