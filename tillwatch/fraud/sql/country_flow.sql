SELECT run_id, event_id, event_date, event_time, user_id, session_id, prev_country, country AS current_country, amount
FROM (SELECT * FROM $flagged_purchases QUALIFY event_date = max(event_date) OVER (PARTITION BY run_id))
WHERE country_changed
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY user_id, event_time, event_id) <= 20
