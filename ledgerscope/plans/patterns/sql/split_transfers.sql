SELECT name_orig, name_dest, simulated_day, count(*) AS transfer_count,
       sum(amount)::DECIMAL(28, 2) AS total_volume, max(amount) AS max_amount,
       min(step) AS first_step, max(step) AS last_step, count(*) FILTER (is_fraud) AS fraud_count
FROM ${graded_ledger}
WHERE type = 'TRANSFER' AND amount > 0 AND amount <= 200000
GROUP BY ALL
HAVING sum(amount) > 200000
