SELECT record_id, balance_delta FROM ${enrich_transactions}
