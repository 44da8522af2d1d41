WITH purchases AS $flagged_purchases,
findings AS (
    SELECT *, 'multiple_purchase_short_time' AS rule_name, if(gap_sec <= 120, 'high', 'medium') AS severity,
           'previous_purchase_gap_sec=' || gap_sec AS evidence
    FROM purchases WHERE short_time
    UNION ALL
    SELECT *, 'high_amount_purchase', 'high', 'amount=' || amount::VARCHAR::DECIMAL(38, 2) || ' threshold=480.00'
    FROM purchases WHERE high_amount
    UNION ALL
    SELECT *, 'country_changed_purchase', 'high', 'prev_country=' || prev_country || ' current_country=' || country
    FROM purchases WHERE country_changed
)
SELECT run_id, sha256(event_id || '||' || rule_name || '||' || make_timestamp(epoch_us(event_time))) AS alert_id,
       event_date, event_time, event_id, user_id, session_id, rule_name, severity, evidence, amount, country
FROM findings
