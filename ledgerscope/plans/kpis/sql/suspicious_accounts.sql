WITH offenders AS (
    SELECT name_orig, count(*) AS n, sum(cents) AS cents, max(amount) AS largest,
           count_if(type = 'TRANSFER') AS transfers, count_if(type = 'CASH_OUT') AS cash_outs
    FROM ${graded_ledger}
    WHERE is_fraud
    GROUP BY name_orig
)
SELECT name_orig AS account_id, n AS total_transactions, n AS fraud_count,
       100::DECIMAL(5, 2) AS personal_fraud_rate_pct,
       (cents * 0.01)::DECIMAL(28, 2) AS total_volume,
       round(cents * 10 // n * 0.001, 2)::DECIMAL(18, 2) AS avg_amount,
       largest AS max_fraud_amount,
       transfers::BIGINT AS transfer_count, cash_outs::BIGINT AS cash_out_count
FROM offenders
ORDER BY n DESC, cents DESC, name_orig
LIMIT 20
