SELECT run_id, event_date, count(*) AS alerted_purchase_count,
       count(*) FILTER (is_fraud) AS confirmed_count,
       count(*) FILTER (NOT is_fraud) AS cleared_count,
       count(*) FILTER (is_fraud IS NULL) AS open_count,
       round(coalesce(sum(amount) FILTER (is_fraud IS NULL), 0), 2) AS open_amount
FROM $flagged_purchases LEFT JOIN $purchase_verdicts USING (event_id)
WHERE alerts > 0
GROUP BY ALL
