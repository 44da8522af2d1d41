WITH replayed AS (
    SELECT run_id, user_id, gap_limit_sec, amount_threshold,
           coalesce(gap_sec <= gap_limit_sec, false)::INT + coalesce(amount >= amount_threshold, false)::INT
               + country_changed::INT AS raised
    FROM $flagged_purchases,
         unnest([60, 120, 300, 600]) AS gaps(gap_limit_sec),
         unnest([400, 450, 480, 495]) AS amounts(amount_threshold)
)
SELECT run_id, gap_limit_sec, amount_threshold, count(*) AS purchase_count, sum(raised)::BIGINT AS alert_count,
       count(*) FILTER (raised > 0) AS alerted_purchase_count,
       count(DISTINCT user_id) FILTER (raised > 0) AS alerted_users,
       (20000 * alerted_purchase_count + purchase_count) // (2 * purchase_count) / 100 AS alerted_purchase_pct
FROM replayed
GROUP BY run_id, gap_limit_sec, amount_threshold
