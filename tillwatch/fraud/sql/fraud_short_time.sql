SELECT * FROM $fraud_alerts WHERE rule_name = 'multiple_purchase_short_time'
