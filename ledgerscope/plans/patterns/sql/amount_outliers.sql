WITH positive AS (SELECT * FROM txn_ledger WHERE amount > 0),
habits AS (
    SELECT name_orig, type, count(*) AS group_rows,
           list(amount ORDER BY amount)[(count(*) + 1) // 2] AS usual_amount
    FROM positive GROUP BY name_orig, type
)
SELECT id, name_orig, type, amount, usual_amount, group_rows, is_fraud
FROM positive JOIN habits USING (name_orig, type)
WHERE group_rows >= 5 AND amount > 10 * usual_amount::DECIMAL(28, 2)
