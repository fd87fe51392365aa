SELECT request_id, account_id, coalesce(risk_score, 10) AS risk_score,
       coalesce(risk_level, 'LOW') AS risk_level, coalesce(total_txns, 0) AS total_txns,
       fraud_txns, avg_amount, max_amount, has_balance_drain
FROM score_requests LEFT JOIN ${account_risk_scores} AS scores USING (account_id)
