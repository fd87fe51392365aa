-- Every feed record, valid or not, with boolean flags, balance delta and tier.
SELECT *,
       if(isnan(balance_orig_before - balance_orig_after), NULL,
          balance_orig_before - balance_orig_after) AS balance_delta,
       CASE WHEN type NOT IN ('TRANSFER', 'CASH_OUT') THEN if(amount > 100000, 'MEDIUM', 'LOW')
            WHEN amount > 200000 OR (balance_orig_before > 0 AND balance_orig_after = 0) THEN 'HIGH'
            ELSE if(amount > 50000, 'MEDIUM', 'LOW')
       END AS risk_tier
FROM (
    SELECT * REPLACE (
        if(isnan(amount), NULL, amount) AS amount,
        if(isnan(balance_orig_before), NULL, balance_orig_before) AS balance_orig_before,
        if(isnan(balance_orig_after), NULL, balance_orig_after) AS balance_orig_after,
        if(isnan(balance_dest_before), NULL, balance_dest_before) AS balance_dest_before,
        if(isnan(balance_dest_after), NULL, balance_dest_after) AS balance_dest_after,
        is_fraud IS DISTINCT FROM 0 AS is_fraud,
        is_flagged_fraud IS DISTINCT FROM 0 AS is_flagged_fraud
    )
    FROM ${canonical_columns}
)
