WITH logged AS ${last_logged_rows},
unchanged AS (
    SELECT * EXCLUDE (audit_id, operation, changed_at, changed_by) FROM logged
    INTERSECT SELECT * FROM txn_ledger
)
SELECT id AS txn_id, audit_id AS last_audit_id,
       CASE WHEN id NOT IN (SELECT id FROM txn_ledger)
           THEN if(operation = 'DELETE', 'DELETED', 'MISSING')
            WHEN operation = 'DELETE' THEN 'REAPPEARED'
            WHEN id IN (SELECT id FROM unchanged) THEN 'MATCHES'
            ELSE 'ALTERED' END AS status
FROM logged
