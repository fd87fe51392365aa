SELECT type, is_fraud, n AS txn_count, amounts[1] AS min_amount,
       amounts[(50 * n + 99) // 100] AS p50, amounts[(90 * n + 99) // 100] AS p90,
       amounts[(99 * n + 99) // 100] AS p99, amounts[n] AS max_amount
FROM (
    SELECT type, is_fraud, count(*) AS n, list(amount ORDER BY amount) AS amounts
    FROM txn_ledger GROUP BY ALL
)
