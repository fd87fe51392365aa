SELECT risk_tier, count(*) AS count, sum(amount)::DECIMAL(28, 2) AS total_volume,
       count(*) FILTER (is_fraud) AS fraud_in_tier,
       round(count(*) * 100000 // (SELECT count(*) FROM txn_ledger) * 0.001, 2)::DECIMAL(5, 2)
           AS pct_of_total
FROM ${graded_ledger}
GROUP BY risk_tier
ORDER BY list_position(['HIGH', 'MEDIUM', 'LOW'], risk_tier)
