SELECT name_dest AS account_id, count(*) AS received_count,
       sum(amount)::DECIMAL(28, 2) AS received_volume, count(DISTINCT name_orig) AS senders,
       count(*) FILTER (is_fraud) AS fraud_count,
       sum(if(is_fraud, amount, 0))::DECIMAL(28, 2) AS fraud_volume,
       count(DISTINCT name_orig) FILTER (tainted) AS tainted_senders
FROM (SELECT *, bool_or(is_fraud) OVER (PARTITION BY name_orig) AS tainted FROM txn_ledger)
GROUP BY name_dest
