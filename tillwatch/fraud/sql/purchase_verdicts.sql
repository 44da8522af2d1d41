SELECT event_id, first(is_fraud ORDER BY labeled_at DESC, is_fraud DESC) AS is_fraud
FROM purchase_labels
WHERE is_fraud IS NOT NULL
GROUP BY event_id
