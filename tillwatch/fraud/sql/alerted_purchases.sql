-- The facts behind each explanation; its wording is not stated here.
SELECT run_id, event_id, a.user_id, string_agg(rule_name, ',' ORDER BY rule_name) AS rule_names,
       if(bool_or(severity = 'high'), 'high', 'medium') AS top_severity,
       count(*) + count(*) FILTER (severity = 'high') AS severity_score,
       prev_event_id, prev_event_time
FROM $fraud_alerts a JOIN $flagged_purchases USING (run_id, event_id)
GROUP BY ALL
