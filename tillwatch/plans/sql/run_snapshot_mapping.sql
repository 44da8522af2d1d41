SELECT run_id, DATE '2026-04-20' + (row_number() OVER (ORDER BY run_id) - 1)::INT AS snapshot_date
FROM run_catalog
WHERE export_listed AND folder_exists
