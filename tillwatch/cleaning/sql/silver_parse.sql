SELECT run_id, * EXCLUDE (run_id, raw_json) FROM $parsed_records
