SELECT run_id, event_id, user_id, event_time, amount, country, prev_event_time, prev_country, gap_sec
FROM $flagged_purchases
