SELECT id, step, type, name_orig, amount, balance_orig_before, is_fraud,
       amount = balance_orig_before AS whole_balance
FROM ${graded_ledger}
WHERE drained
