WITH sessions AS (
    SELECT run_id, min(event_date) AS start_date,
           string_agg(event_type[1], '' ORDER BY event_time, event_id) AS initials
    FROM clean_events
    GROUP BY run_id, user_id, session_id
),
counts AS (
    SELECT run_id, start_date, step_name, step_order,
           count(*) FILTER (initials LIKE ['%v%', '%v%s%', '%v%s%a%', '%v%s%a%p%'][step_order]) AS session_count
    FROM sessions, $funnel_steps
    GROUP BY ALL
)
SELECT *,
       session_count / nullif(lag(session_count) OVER (PARTITION BY run_id, start_date ORDER BY step_order), 0)
           AS conversion_from_prev
FROM counts
