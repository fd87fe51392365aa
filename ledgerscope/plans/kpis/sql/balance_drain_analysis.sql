SELECT type, count(*) FILTER (drained) AS balance_drain_count, count(*) AS total_count,
       round(balance_drain_count * 100000 // total_count * 0.001, 2)::DECIMAL(5, 2)
           AS drain_rate_pct,
       if(bool_or(drained), count(*) FILTER (drained AND is_fraud), NULL) AS confirmed_fraud_drains
FROM ${graded_ledger}
GROUP BY type
ORDER BY drain_rate_pct DESC, type
