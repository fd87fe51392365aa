SELECT type AS transaction_type, count(*) AS total_count,
       sum(amount)::DECIMAL(28, 2) AS total_volume,
       count(*) FILTER (is_fraud) AS fraud_count,
       count(*) FILTER (is_flagged_fraud) AS flagged_count
FROM ${merge_corrections}
GROUP BY type
