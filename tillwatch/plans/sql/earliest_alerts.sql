SELECT run_id, (row_number() OVER in_order)::INT AS row_position, * EXCLUDE (run_id)
FROM $fraud_alerts
WINDOW in_order AS (PARTITION BY run_id ORDER BY event_date, event_time, event_id, rule_name)
QUALIFY row_position <= 50
