WITH daily AS (
    SELECT run_id, event_date, count(*) AS purchase_count, sum(alerts)::BIGINT AS alert_count,
           count(*) FILTER (alerts > 0) AS alerted_purchase_count,
           round(coalesce(sum(amount), 0), 2) AS revenue,
           round(coalesce(sum(amount) FILTER (alerts > 0), 0), 2) AS alerted_revenue
    FROM $flagged_purchases
    GROUP BY ALL
)
SELECT *,
       (20000 * alerted_purchase_count + purchase_count) // (2 * purchase_count) / 100 AS alerted_purchase_pct,
       sum(20000 * alerted_purchase_count + purchase_count) OVER so_far // sum(2 * purchase_count) OVER so_far / 100
           AS running_alerted_pct
FROM daily
WINDOW so_far AS (PARTITION BY run_id ORDER BY event_date)
