SELECT *,
       round(frauds_caught * 10000000 // nullif(alerts, 0) * 0.00001, 4)::DECIMAL(7, 4)
           AS precision_pct,
       round(frauds_caught * 10000000 // (
           SELECT nullif(count(*), 0) FROM txn_ledger
                      WHERE is_fraud AND type IN ('TRANSFER', 'CASH_OUT')
       ) * 0.00001, 4)::DECIMAL(7, 4) AS recall_pct
FROM (
    SELECT DISTINCT amount AS threshold, count(*) OVER above AS alerts,
           count(*) FILTER (is_fraud) OVER above AS frauds_caught,
           coalesce(sum(amount) FILTER (is_fraud) OVER above, 0)::DECIMAL(28, 2)
               AS fraud_volume_caught
    FROM txn_ledger
    WHERE type IN ('TRANSFER', 'CASH_OUT')
    WINDOW above AS (ORDER BY amount GROUPS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)
