WITH RECURSIVE links AS (
    SELECT * FROM txn_ledger WHERE type = 'TRANSFER' AND is_fraud AND name_orig <> name_dest
),
edges (a, b) AS (SELECT name_orig, name_dest FROM links UNION SELECT name_dest, name_orig
    FROM links),
members (account_id, ring_id) USING KEY (account_id) AS (
    SELECT DISTINCT a, a FROM edges
    UNION ALL
    SELECT b, min(changed.ring_id)
    FROM members AS changed
    JOIN edges ON a = changed.account_id
    JOIN recurring.members AS known ON b = known.account_id
    WHERE changed.ring_id < known.ring_id
    GROUP BY b
),
rings AS (
    SELECT ring_id, count(DISTINCT account_id) AS ring_accounts, count(id) AS ring_transfers,
           sum(amount)::DECIMAL(28, 2) AS ring_volume
    FROM members LEFT JOIN links ON name_orig = account_id
    GROUP BY ring_id
)
SELECT * FROM members JOIN rings USING (ring_id)
