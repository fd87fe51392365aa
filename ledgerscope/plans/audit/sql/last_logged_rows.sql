SELECT * FROM ${logged_rows} QUALIFY audit_id = max(audit_id) OVER (PARTITION BY id)
