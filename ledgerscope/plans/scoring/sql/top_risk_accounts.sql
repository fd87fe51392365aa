WITH volumes AS (
    SELECT name_orig AS account_id, sum(amount)::DECIMAL(28, 2) AS total_volume
    FROM txn_ledger GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY risk_score DESC, fraud_txns DESC, total_volume DESC,
           account_id))::INT
           AS rank_no,
       account_id, risk_score, risk_level, total_txns, fraud_txns, total_volume
FROM ${account_risk_scores} AS scores JOIN volumes USING (account_id)
ORDER BY rank_no
LIMIT 20
