WITH merged AS $silver_merge,
earlier AS $fraud_alerts,
refreshed AS (WITH clean_events AS (SELECT * FROM merged) SELECT * FROM $fraud_alerts),
changes AS (
    SELECT *, 'inserted' AS change_type FROM refreshed ANTI JOIN earlier USING (run_id, alert_id)
    UNION ALL
    SELECT *, 'deleted' FROM earlier ANTI JOIN refreshed USING (run_id, alert_id)
    UNION ALL
    SELECT *, 'updated' FROM (FROM refreshed EXCEPT FROM earlier) SEMI JOIN earlier USING (run_id, alert_id)
)
SELECT run_id, change_type, * EXCLUDE (run_id, change_type) FROM changes
