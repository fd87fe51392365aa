-- Without the load time.
SELECT id, NULL::BIGINT AS record_id, * EXCLUDE (id, loaded_at) FROM txn_ledger
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM txn_ledger) + row_number() OVER (ORDER BY record_id),
       * EXCLUDE (balance_delta, risk_tier)
FROM ${loadable_records}
