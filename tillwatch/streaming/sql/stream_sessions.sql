SELECT run_id, s.user_id, session_start, max(s.event_time) AS session_end,
       count(*) AS event_count, count(*) FILTER (event_type = 'purchase') AS purchase_count
FROM $sessionize s JOIN clean_events USING (run_id, event_id)
GROUP BY ALL
