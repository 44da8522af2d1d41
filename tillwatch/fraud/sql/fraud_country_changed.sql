SELECT * FROM $fraud_alerts WHERE rule_name = 'country_changed_purchase'
