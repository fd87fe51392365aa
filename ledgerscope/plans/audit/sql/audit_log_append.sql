-- Without the JSON text, whose layout is free.
SELECT (SELECT coalesce(max(audit_id), 0) FROM audit_log) + row_number() OVER (ORDER BY change_id)
           AS audit_id,
       change_id, txn_id, 'transactions' AS table_name, operation,
       requested_at AS changed_at, requested_by AS changed_by,
       type AS image_type, amount AS image_amount,
       is_fraud AS image_is_fraud, is_flagged_fraud AS image_is_flagged_fraud
FROM ${applied_changes}
