WITH RECURSIVE edges (a, b) AS (
    SELECT DISTINCT unnest([name_orig, name_dest]), unnest([name_dest, name_orig])
    FROM txn_ledger WHERE type = 'TRANSFER'
),
reached (account_id, hops, nearest_source) USING KEY (account_id) AS (
    SELECT DISTINCT name_orig, 0, name_orig FROM txn_ledger WHERE is_fraud
    UNION ALL
    SELECT b, min(hops) + 1, min(nearest_source)
    FROM reached JOIN edges ON a = account_id
    WHERE b NOT IN (SELECT account_id FROM recurring.reached)
    GROUP BY b
)
SELECT * FROM reached FULL JOIN (SELECT DISTINCT a AS account_id FROM edges) USING (account_id)
