WITH incoming AS (
    SELECT *, min(record_id) OVER (
               PARTITION BY step, type, amount, name_orig, balance_orig_before, balance_orig_after,
                            name_dest, balance_dest_before, balance_dest_after) AS first_record
    FROM ${loadable_records}
)
SELECT record_id,
       CASE WHEN min(l.id) IS NOT NULL THEN 'IN_LEDGER'
            WHEN record_id = first_record THEN 'INSERTED' ELSE 'REPEAT' END AS outcome,
       min(l.id) AS ledger_id
FROM incoming AS i
LEFT JOIN txn_ledger AS l
    ON l.step = i.step AND l.type = i.type AND l.amount = i.amount
    AND l.name_orig = i.name_orig AND l.name_dest = i.name_dest
    AND l.balance_orig_before IS NOT DISTINCT FROM i.balance_orig_before
    AND l.balance_orig_after IS NOT DISTINCT FROM i.balance_orig_after
    AND l.balance_dest_before IS NOT DISTINCT FROM i.balance_dest_before
    AND l.balance_dest_after IS NOT DISTINCT FROM i.balance_dest_after
GROUP BY record_id, first_record
