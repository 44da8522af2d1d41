SELECT run_id, (row_number() OVER in_order)::INT AS row_position, * EXCLUDE (run_id)
FROM $funnel_mart
WINDOW in_order AS (PARTITION BY run_id ORDER BY event_date, step_name)
QUALIFY row_position <= 50
