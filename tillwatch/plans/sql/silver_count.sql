SELECT run_id, count(*) AS row_count FROM $silver_dedup GROUP BY run_id
