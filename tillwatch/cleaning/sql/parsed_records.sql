-- Every bronze row with its event fields, and the reason why it is unusable, if it is.
WITH objects AS (
    SELECT *, CASE WHEN try(json_type(raw_json)) = 'OBJECT' THEN raw_json END AS payload
    FROM raw_events
),
fields AS (
    SELECT *,
           payload ->> 'event_id' AS event_id,
           TRY_CAST(CASE
               WHEN regexp_full_match(payload ->> 'event_time', '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d([.,]\d+)?')
                   THEN replace(payload ->> 'event_time', ',', '.') || 'Z'
               WHEN regexp_full_match(payload ->> 'event_time',
                                      '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d([.,]\d+)?(Z|[+-]\d\d(:?\d\d)?)')
                   THEN replace(payload ->> 'event_time', ',', '.')
           END AS TIMESTAMPTZ) AS event_time,
           payload ->> 'event_type' AS event_type,
           payload ->> 'user_id' AS user_id,
           payload ->> 'session_id' AS session_id,
           payload ->> 'product_id' AS product_id,
           payload ->> 'search_query' AS search_query,
           CASE WHEN json_type(payload -> 'amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (payload ->> 'amount')::DOUBLE END AS amount,
           payload ->> 'country' AS country
    FROM objects
)
SELECT * EXCLUDE (payload),
       CASE WHEN payload IS NULL THEN 'not_json_object'
            WHEN event_id IS NULL THEN 'missing_event_id'
            WHEN event_time IS NULL THEN 'bad_event_time'
            WHEN coalesce(event_type, '') NOT IN ('view', 'search', 'add_to_cart', 'purchase') THEN 'bad_event_type'
            WHEN user_id IS NULL THEN 'missing_user_id'
            WHEN session_id IS NULL THEN 'missing_session_id'
       END AS reason
FROM fields
