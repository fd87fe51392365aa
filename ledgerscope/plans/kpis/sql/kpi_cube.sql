SELECT simulated_day, type, risk_tier, count(*) AS txn_count,
       sum(amount)::DECIMAL(28, 2) AS total_volume,
       count(*) FILTER (is_fraud) AS fraud_count,
       count(*) FILTER (is_flagged_fraud) AS flagged_count,
       count(DISTINCT name_orig) AS unique_senders
FROM ${graded_ledger}
GROUP BY CUBE (simulated_day, type, risk_tier)
HAVING count(*) > 0
