SELECT '20260410_01' AS run_id, * FROM $bronze_project
