WITH RECURSIVE links AS $account_links,
reach AS (
    SELECT user_id, user_id AS origin FROM links
    UNION
    SELECT neighbour, origin FROM reach JOIN links USING (user_id)
),
grouped AS (SELECT user_id, min(origin) AS group_id FROM reach GROUP BY user_id),
alerted AS (SELECT user_id, count(*) AS raised FROM $fraud_alerts GROUP BY user_id)
SELECT user_id, group_id, count(*) OVER whole_group AS group_size, coalesce(raised, 0) AS user_alerts,
       (sum(coalesce(raised, 0)) OVER whole_group)::BIGINT AS group_alerts
FROM grouped LEFT JOIN alerted USING (user_id)
WINDOW whole_group AS (PARTITION BY group_id)
