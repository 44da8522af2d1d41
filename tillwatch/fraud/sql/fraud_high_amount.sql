SELECT * FROM $fraud_alerts WHERE rule_name = 'high_amount_purchase'
