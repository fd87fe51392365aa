SELECT name_orig AS account_id, count(*) AS total_txns, count(*) FILTER (is_fraud) AS fraud_txns,
       round(sum(cents) * 10 // count(*) * 0.001, 2)::DECIMAL(18, 2) AS avg_amount,
       max(amount) AS max_amount,
       CASE WHEN bool_or(drained) THEN TRUE
            WHEN bool_or(balance_orig_before <= 0 OR balance_orig_after <> 0) THEN FALSE
       END AS has_balance_drain
FROM ${graded_ledger}
GROUP BY name_orig
