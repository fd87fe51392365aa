-- The loaded rows stand in for the ledger.
WITH txn_ledger AS ${etl_load}
SELECT * FROM ${fraud_by_type} ORDER BY total_volume DESC, transaction_type
