-- The feed's records stand in for the ledger.
WITH txn_ledger AS ${countable_records}
SELECT account_id, risk_score, risk_level, total_txns, fraud_txns FROM ${account_risk_scores}
