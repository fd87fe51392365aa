SELECT type AS transaction_type, count(*) AS total_count, count(*) FILTER (is_fraud) AS fraud_count,
       count(*) FILTER (drained) AS balance_drain_count,
       if(bool_or(drained), count(*) FILTER (drained AND is_fraud), NULL) AS confirmed_fraud_drains,
       round(confirmed_fraud_drains * 100000 // nullif(fraud_count, 0) * 0.001, 2)::DECIMAL(5, 2)
           AS drained_fraud_pct
FROM ${graded_ledger}
GROUP BY type
