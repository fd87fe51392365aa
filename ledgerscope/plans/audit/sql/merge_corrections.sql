WITH last_changes AS (
    SELECT *, count(*) OVER (PARTITION BY txn_id) AS changes
    FROM ${applied_changes}
    QUALIFY change_id = max(change_id) OVER (PARTITION BY txn_id)
)
SELECT l.* REPLACE (
           coalesce(c.type, l.type) AS type,
           coalesce(c.amount, l.amount) AS amount,
           coalesce(c.is_fraud, l.is_fraud) AS is_fraud,
           coalesce(c.is_flagged_fraud, l.is_flagged_fraud) AS is_flagged_fraud
       ),
       coalesce(changes, 0) AS updates_applied
FROM txn_ledger AS l LEFT JOIN last_changes AS c ON id = txn_id
WHERE operation IS DISTINCT FROM 'DELETE'
