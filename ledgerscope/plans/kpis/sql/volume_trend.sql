SELECT simulated_day, count(*) AS daily_transactions, sum(amount)::DECIMAL(28, 2) AS daily_volume,
       count(*) FILTER (is_fraud) AS daily_fraud, count(DISTINCT name_orig) AS active_customers
FROM ${graded_ledger}
GROUP BY ALL
ORDER BY simulated_day
