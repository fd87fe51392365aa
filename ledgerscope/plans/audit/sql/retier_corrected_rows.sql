WITH corrected AS ${merge_corrections},
regraded AS (WITH txn_ledger AS (SELECT * FROM corrected) SELECT * FROM ${graded_ledger})
SELECT id, original.risk_tier AS old_tier, regraded.risk_tier AS new_tier, regraded.type,
       regraded.amount
FROM ${graded_ledger} AS original JOIN regraded USING (id)
WHERE old_tier <> new_tier
