-- The four arguments stand in for the table of requests.
WITH score_requests AS (
    SELECT unnest([1, 2, 3, 4]) AS request_id,
           unnest(['C90000000001', arg_min(name_orig, id), 'NO_SUCH_ACCOUNT', NULL]) AS account_id
    FROM txn_ledger WHERE is_fraud
)
SELECT * RENAME (request_id AS call_no) FROM ${score_requested_accounts}
