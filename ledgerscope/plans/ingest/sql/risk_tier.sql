SELECT record_id, risk_tier FROM ${enrich_transactions}
