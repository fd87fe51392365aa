SELECT * EXCLUDE (audit_id, operation, changed_at, changed_by)
FROM ${last_logged_rows}
WHERE operation = 'DELETE' AND id NOT IN (SELECT id FROM txn_ledger)
  AND COLUMNS('step|type|amount|name_.*|is_.*') IS NOT NULL
