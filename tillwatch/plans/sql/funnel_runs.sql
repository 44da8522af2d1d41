SELECT *
FROM $run_snapshot_mapping JOIN $funnel_mart USING (run_id)
WHERE run_id IN (SELECT run_id FROM run_catalog WHERE has_funnel_mart)
