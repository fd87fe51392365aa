SELECT record_id, is_fraud, is_flagged_fraud FROM ${enrich_transactions}
