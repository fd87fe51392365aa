WITH RECURSIVE transfers AS (SELECT * FROM txn_ledger WHERE type = 'TRANSFER'),
tainted AS (
    SELECT id, name_dest, step FROM transfers WHERE is_fraud
    UNION
    SELECT t.id, t.name_dest, t.step
    FROM tainted JOIN transfers AS t ON t.name_orig = tainted.name_dest AND t.step >= tainted.step
),
reached AS (
    SELECT name_dest AS account_id, min(step) AS reached_step, count(*) AS tainted_transfers
    FROM tainted GROUP BY ALL
)
SELECT *, (SELECT coalesce(sum(amount), 0) FROM txn_ledger
           WHERE type = 'CASH_OUT' AND name_orig = account_id AND step >= reached_step
          )::DECIMAL(28, 2) AS cashed_out
FROM reached
