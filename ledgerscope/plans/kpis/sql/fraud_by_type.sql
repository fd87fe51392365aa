WITH types AS (
    SELECT type, count(*) AS n, sum(cents) AS cents, count(*) FILTER (is_fraud) AS frauds
    FROM ${graded_ledger}
    GROUP BY type
)
SELECT type AS transaction_type, n AS total_count,
       (cents * 0.01)::DECIMAL(28, 2) AS total_volume,
       frauds AS fraud_count,
       round(frauds * 10000000 // n * 0.00001, 4)::DECIMAL(7, 4) AS fraud_rate_pct,
       round(cents * 10 // n * 0.001, 2)::DECIMAL(18, 2) AS avg_amount,
       round(n * 100000 // (SELECT sum(n) FROM types) * 0.001, 2)::DECIMAL(5, 2)
           AS pct_of_total_txns
FROM types
ORDER BY cents DESC, type
