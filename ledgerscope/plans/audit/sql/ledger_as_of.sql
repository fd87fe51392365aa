WITH entries AS (SELECT * FROM ${logged_rows} WHERE changed_at IS NOT NULL),
by_then AS (
    SELECT * FROM entries WHERE changed_at <= TIMESTAMP '2025-03-25'
    QUALIFY audit_id = max(audit_id) OVER (PARTITION BY id)
),
afterwards AS (
    SELECT *, operation = 'DELETE' AS known FROM entries WHERE id NOT IN (SELECT id FROM by_then)
    QUALIFY audit_id = min(audit_id) OVER (PARTITION BY id)
)
SELECT id, TRUE AS values_known, type, amount, is_fraud FROM by_then WHERE operation = 'UPDATE'
UNION ALL
SELECT id, known, if(known, type, NULL), if(known, amount, NULL), if(known, is_fraud, NULL)
FROM afterwards WHERE loaded_at <= TIMESTAMP '2025-03-25'
UNION ALL
SELECT id, TRUE, type, amount, is_fraud
FROM txn_ledger WHERE loaded_at <= TIMESTAMP '2025-03-25' AND id NOT IN (SELECT id FROM entries)
