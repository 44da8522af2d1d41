WITH merged AS $silver_merge,
refreshed AS (WITH clean_events AS (SELECT * FROM merged) SELECT * FROM $funnel_mart)
SELECT refreshed.*, earlier.user_count AS old_user_count
FROM refreshed LEFT JOIN $funnel_mart earlier USING (run_id, event_date, step_name)
