WITH corrected AS ${merge_corrections},
rescored AS (WITH txn_ledger AS (SELECT * FROM corrected) SELECT * FROM ${sender_scores})
SELECT account_id, original.risk_score AS old_score, rescored.risk_score AS new_score,
       CASE WHEN new_score IS NULL THEN 'REMOVED'
            WHEN account_id IN (
                SELECT name_orig FROM txn_ledger JOIN ${applied_changes} AS c ON id = txn_id
            ) THEN 'RESCORED'
            ELSE 'KEPT' END AS outcome
FROM ${sender_scores} AS original LEFT JOIN rescored USING (account_id)
