-- Both sides of each row; `direction` is 1 where the money comes in.
SELECT id, step, amount, is_fraud, 'ORIG' AS side, name_orig AS account_id,
       balance_orig_before AS opening, balance_orig_after AS closing,
       if(type = 'CASH_IN', 1, -1) AS direction
FROM txn_ledger
UNION ALL
SELECT id, step, amount, is_fraud, 'DEST', name_dest, balance_dest_before, balance_dest_after,
       if(type = 'CASH_IN', -1, 1)
FROM txn_ledger
