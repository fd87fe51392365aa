-- The ledger with what the jobs derive from each row. Ratios elsewhere are taken over whole cents,
-- cut one place further than needed and then rounded, because DuckDB divides in floating point.
SELECT *,
       (amount::DECIMAL(30, 2) * 100)::HUGEINT AS cents,
       (step // 24 + 1)::INT AS simulated_day,
       coalesce(balance_orig_before > 0 AND balance_orig_after = 0, FALSE) AS drained,
       CASE WHEN type NOT IN ('TRANSFER', 'CASH_OUT') THEN if(amount > 100000, 'MEDIUM', 'LOW')
            WHEN amount > 200000 OR drained THEN 'HIGH'
            ELSE if(amount > 50000, 'MEDIUM', 'LOW')
       END AS risk_tier
FROM txn_ledger
