SELECT record_id, step, name_orig AS account_id,
       if(amount > 200000, 'large_amount', 'drain') AS reason,
       (SELECT count(*) FROM txn_ledger WHERE name_orig = r.name_orig) AS ledger_txns,
       (SELECT count(*) FROM txn_ledger WHERE name_orig = r.name_orig AND is_fraud) AS ledger_frauds
FROM ${enrich_transactions} AS r
WHERE risk_tier = 'HIGH'
