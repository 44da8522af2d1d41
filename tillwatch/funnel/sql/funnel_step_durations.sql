WITH firsts AS (
    SELECT * FROM clean_events
    QUALIFY row_number() OVER (PARTITION BY run_id, user_id, session_id, event_type ORDER BY event_time, event_id) = 1
),
durations AS (
    SELECT run_id, f.event_type AS from_step, e.event_type AS to_step,
           min(epoch_us(e.event_time) - epoch_us(f.event_time)) / 1e6 AS duration
    FROM firsts f
    JOIN clean_events e USING (run_id, user_id, session_id)
    JOIN $funnel_steps ON prev_step = f.event_type AND step_name = e.event_type
    WHERE (e.event_time, e.event_id) > (f.event_time, f.event_id)
    GROUP BY run_id, user_id, session_id, from_step, to_step
)
SELECT run_id, from_step, to_step, count(*) AS session_count, avg(duration) AS mean_sec,
       list(duration ORDER BY duration)[(count(*) + 1) // 2] AS median_sec,
       list(duration ORDER BY duration)[(9 * count(*) + 9) // 10] AS p90_sec
FROM durations
GROUP BY run_id, from_step, to_step
