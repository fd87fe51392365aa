WITH graded AS ${graded_ledger},
weeks AS (SELECT *, unnest(range(7)) AS days_later FROM graded)
SELECT (simulated_day + days_later)::INT AS simulated_day,
       count(*) FILTER (days_later = 0) AS daily_transactions,
       count(*) AS week_transactions, sum(amount)::DECIMAL(28, 2) AS week_volume,
       count(DISTINCT name_orig) AS week_senders,
       round(count_if(is_fraud) * 10000000 // count(*) * 0.00001, 4)::DECIMAL(7, 4)
           AS week_fraud_rate_pct
FROM weeks
WHERE weeks.simulated_day + days_later <= (SELECT max(simulated_day) FROM graded)
GROUP BY 1
