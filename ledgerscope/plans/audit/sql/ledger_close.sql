WITH corrected AS MATERIALIZED (SELECT * FROM ${merge_corrections}),
loaded AS MATERIALIZED (
    SELECT step, type, amount, is_fraud
    FROM ${loadable_records} JOIN ${merge_feed_into_ledger} USING (record_id)
    WHERE outcome = 'INSERTED'
),
movements AS (
    SELECT 'OPENING' AS movement, step, type, amount, is_fraud FROM txn_ledger
    UNION ALL
    SELECT 'LOADED', * FROM loaded
    UNION ALL
    SELECT if(c.id IS NULL, 'DELETED', 'UPDATED_FROM'), l.step, l.type, l.amount, l.is_fraud
    FROM txn_ledger AS l LEFT JOIN corrected AS c ON c.id = l.id
    WHERE updates_applied IS DISTINCT FROM 0
    UNION ALL
    SELECT 'UPDATED_TO', step, type, amount, is_fraud FROM corrected WHERE updates_applied > 0
    UNION ALL
    SELECT 'CLOSING', step, type, amount, is_fraud FROM corrected
    UNION ALL
    SELECT 'CLOSING', * FROM loaded
)
SELECT movement, (step // 24 + 1)::INT AS simulated_day, type, count(*) AS txn_count,
       sum(amount)::DECIMAL(28, 2) AS total_volume, count(*) FILTER (is_fraud) AS fraud_count
FROM movements
GROUP BY ALL
