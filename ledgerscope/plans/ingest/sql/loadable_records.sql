-- The valid, storable feed records as the table would hold them.
SELECT record_id, step, type, c.amount, name_orig, c.balance_orig_before, c.balance_orig_after,
       name_dest, c.balance_dest_before, c.balance_dest_after, is_fraud, is_flagged_fraud,
       c.balance_delta, risk_tier
FROM ${enrich_transactions} AS e JOIN ${enforce_contract} AS c USING (record_id)
WHERE violation IS NULL
