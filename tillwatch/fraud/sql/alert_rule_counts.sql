SELECT * EXCLUDE (total_amount) FROM $fraud_rule_summary
