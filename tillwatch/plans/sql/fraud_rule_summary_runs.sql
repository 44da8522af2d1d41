SELECT *
FROM $run_snapshot_mapping JOIN $daily_rule_totals USING (run_id)
WHERE run_id IN (SELECT run_id FROM run_catalog WHERE has_fraud_mart)
