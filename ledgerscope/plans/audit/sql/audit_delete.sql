-- Without the JSON text, the time and the user.
SELECT id AS txn_id,
       (SELECT coalesce(max(audit_id), 0) FROM audit_log)
           + row_number() OVER (ORDER BY id) AS audit_id,
       'transactions' AS table_name, 'DELETE' AS operation, NULL::VARCHAR AS new_data,
       amount AS image_amount, name_orig AS image_name_orig
FROM txn_ledger
WHERE balance_orig_after = 0
