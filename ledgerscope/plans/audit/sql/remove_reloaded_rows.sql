SELECT id, min(id) OVER alike AS kept_id, count(*) OVER alike AS copies, amount
FROM txn_ledger
WINDOW alike AS (
    PARTITION BY step, type, amount, name_orig, balance_orig_before, balance_orig_after,
                 name_dest, balance_dest_before, balance_dest_after, is_fraud, is_flagged_fraud)
QUALIFY id <> kept_id
