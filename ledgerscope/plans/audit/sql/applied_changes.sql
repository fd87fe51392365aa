-- The changes that find their row, each with the four correctable values as it leaves them.
WITH queue AS (SELECT DISTINCT * FROM txn_changes WHERE operation IN ('UPDATE', 'DELETE'))
SELECT change_id, txn_id, operation, requested_at, requested_by,
       coalesce(last(if(operation = 'UPDATE', new_type, NULL) IGNORE NULLS) OVER w, type) AS type,
       coalesce(last(if(operation = 'UPDATE', new_amount, NULL) IGNORE NULLS) OVER w, amount)
           AS amount,
       coalesce(last(if(operation = 'UPDATE', new_is_fraud, NULL) IGNORE NULLS) OVER w, is_fraud)
           AS is_fraud,
       coalesce(last(if(operation = 'UPDATE', new_is_flagged_fraud, NULL) IGNORE NULLS) OVER w,
                is_flagged_fraud) AS is_flagged_fraud
FROM queue AS q JOIN txn_ledger ON id = txn_id
WHERE NOT EXISTS (
    SELECT 1 FROM queue AS d
    WHERE d.txn_id = q.txn_id AND d.operation = 'DELETE' AND d.change_id < q.change_id
)
WINDOW w AS (PARTITION BY txn_id ORDER BY change_id)
