-- Without the JSON text, the time and the user.
SELECT id AS txn_id,
       (SELECT coalesce(max(audit_id), 0) FROM audit_log)
           + row_number() OVER (ORDER BY id) AS audit_id,
       'transactions' AS table_name, 'UPDATE' AS operation, NULL::VARCHAR AS old_data,
       amount AS image_amount, TRUE AS image_is_flagged_fraud
FROM txn_ledger
WHERE type = 'TRANSFER' AND amount > 200000
