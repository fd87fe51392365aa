SELECT name_orig AS account_id, start_step, count(*) AS txn_count,
       sum(amount)::DECIMAL(28, 2) AS total_volume, max(amount) AS max_amount
FROM (SELECT *, step - unnest(range(6)) AS start_step FROM ${countable_records})
WHERE start_step % 3 = 0
GROUP BY ALL
HAVING count(*) >= 8
