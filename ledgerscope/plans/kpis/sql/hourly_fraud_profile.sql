WITH types AS (SELECT type, avg(is_fraud::INT) AS rate FROM txn_ledger GROUP BY type)
SELECT type, (step % 24 + 24) % 24 AS hour_of_day,
       count(*) AS txn_count, count(*) FILTER (is_fraud) AS fraud_count,
       round(fraud_count * 10000000 // txn_count * 0.00001, 4)::DECIMAL(7, 4) AS fraud_rate_pct,
       fraud_count / txn_count / nullif(any_value(rate), 0) AS lift
FROM txn_ledger JOIN types USING (type)
GROUP BY type, hour_of_day
